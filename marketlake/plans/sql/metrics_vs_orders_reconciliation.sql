-- Orders Shopee reports per shop and day next to the distinct non-cancelled orders of the order export.
WITH head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows
  WHERE starts_with(source_file, 'Shopee_Key_Metrics_') AND row_no = 3
), recs AS (
  SELECT r.source_file, cells[list_position(h, 'Date')] AS d, cells[list_position(h, 'Orders')] AS orders
  FROM sheet_rows r JOIN head USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Shopee_Key_Metrics_') AND r.row_no > 3 AND len(r.cells) > 0
), typed AS (
  SELECT regexp_extract(source_file, '^Shopee_Key_Metrics_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_)?([^_.]+)', 1) AS shop_id,
         d, coalesce(
           CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(d, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END) AS day,
         CASE WHEN TRY_CAST(orders AS DECIMAL(38, 9)) = floor(TRY_CAST(orders AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(orders AS DECIMAL(38, 9)) AS BIGINT) END AS orders
  FROM recs
), reported AS (
  SELECT shop_id, day, orders FROM typed WHERE d IS NULL OR trim(d) = '' OR day IS NOT NULL
), exported AS (
  SELECT shop_id, CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS day, count(DISTINCT order_id) AS n
  FROM shop_order_lines
  WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
    AND try_strptime(order_creation_date, '%Y-%m-%d %H:%M') IS NOT NULL
  GROUP BY ALL
)
SELECT r.shop_id AS Shop_ID, r.day AS Date, r.orders AS Orders_Reported, CAST(coalesce(e.n, 0) AS BIGINT) AS Orders_Exported,
       CAST(r.orders - coalesce(e.n, 0) AS BIGINT) AS Difference
FROM reported r LEFT JOIN exported e ON r.shop_id = e.shop_id AND r.day = e.day
