-- Daily TikTok Shop metrics per shop summed over account files, conversion recomputed on a 0-100 scale.
WITH head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows
  WHERE starts_with(source_file, 'TikTok_Key_Metrics_') AND row_no = 4
), recs AS (
  SELECT regexp_extract(r.source_file, '^TikTok_Key_Metrics_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_)?([^_.]+)', 1) AS shop_id,
         CAST(strptime('01' || regexp_extract(r.source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         r.cells[list_position(h, 'Date')] AS d,
         TRY_CAST(r.cells[list_position(h, 'GMV (S$)')] AS DOUBLE) AS gmv,
         TRY_CAST(r.cells[list_position(h, 'Refunds (S$)')] AS DOUBLE) AS refunds,
         TRY_CAST(r.cells[list_position(h, 'Gross Revenue (with platform product subsidy)')] AS DOUBLE) AS gross,
         TRY_CAST(r.cells[list_position(h, 'Items sold')] AS DECIMAL(38, 9)) AS items,
         TRY_CAST(r.cells[list_position(h, 'Buyers')] AS DECIMAL(38, 9)) AS buyers,
         TRY_CAST(r.cells[list_position(h, 'Page views')] AS DECIMAL(38, 9)) AS views,
         TRY_CAST(r.cells[list_position(h, 'Visitors')] AS DECIMAL(38, 9)) AS visitors,
         TRY_CAST(r.cells[list_position(h, 'SKU orders')] AS DECIMAL(38, 9)) AS sku_orders,
         TRY_CAST(r.cells[list_position(h, 'Orders')] AS DECIMAL(38, 9)) AS orders
  FROM sheet_rows r JOIN head USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'TikTok_Key_Metrics_') AND r.row_no > 4 AND len(r.cells) > 0
), dated AS (
  SELECT *, coalesce(
           CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(d, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END) AS day
  FROM recs
), whole AS (
  SELECT shop_id, period, day, gmv, refunds, gross,
         CASE WHEN items = floor(items) THEN CAST(items AS BIGINT) END AS items,
         CASE WHEN buyers = floor(buyers) THEN CAST(buyers AS BIGINT) END AS buyers,
         CASE WHEN views = floor(views) THEN CAST(views AS BIGINT) END AS views,
         CASE WHEN visitors = floor(visitors) THEN CAST(visitors AS BIGINT) END AS visitors,
         CASE WHEN sku_orders = floor(sku_orders) THEN CAST(sku_orders AS BIGINT) END AS sku_orders,
         CASE WHEN orders = floor(orders) THEN CAST(orders AS BIGINT) END AS orders
  FROM dated WHERE day IS NOT NULL
), summed AS (
  SELECT shop_id, day, min(period) AS period,
         coalesce(sum(gmv), 0) AS gmv, coalesce(sum(refunds), 0) AS refunds, coalesce(sum(gross), 0) AS gross,
         CAST(coalesce(sum(items), 0) AS BIGINT) AS items, CAST(coalesce(sum(buyers), 0) AS BIGINT) AS buyers,
         CAST(coalesce(sum(views), 0) AS BIGINT) AS views, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
         CAST(coalesce(sum(sku_orders), 0) AS BIGINT) AS sku_orders, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders
  FROM whole GROUP BY ALL
)
SELECT day AS Date, gmv AS GMV, refunds AS Refunds, gross AS Gross_Revenue, items AS Items_Sold, buyers AS Buyers,
       views AS Page_Views, visitors AS Visitors, sku_orders AS SKU_Orders, orders AS Orders,
       CASE WHEN visitors <> 0 THEN round_even(CAST(orders AS DOUBLE) / visitors * 100, 2) END AS Conversion_Rate,
       shop_id AS Shop_ID, period AS _period
FROM summed
