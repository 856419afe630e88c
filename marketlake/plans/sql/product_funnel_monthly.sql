-- Monthly Shopee item funnel per shop: visitors, cart adders, paying buyers and sales over the item's live variations.
WITH head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows WHERE starts_with(source_file, 'Shopee_Product_') AND row_no = 0
), recs AS (
  SELECT nullif(regexp_extract(r.source_file, '^Shopee_Product_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         CAST(try_strptime('01' || nullif(regexp_extract(r.source_file, '_((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})(?:[_.]|$)', 1), ''), '%d%b%Y') AS DATE) AS period,
         nullif(r.cells[list_position(h.h, 'Current Variation Status')], '-') AS status,
         nullif(r.cells[list_position(h.h, 'Item ID')], '-') AS item_id,
         replace(nullif(r.cells[list_position(h.h, 'Product Visitors (Visit)')], '-'), ',', '') AS visit,
         replace(nullif(r.cells[list_position(h.h, 'Product Visitors (Add to Cart)')], '-'), ',', '') AS cart,
         replace(nullif(r.cells[list_position(h.h, 'Buyers (Paid Order)')], '-'), ',', '') AS buyers,
         replace(nullif(r.cells[list_position(h.h, 'Sales (Paid Order) (SGD)')], '-'), ',', '') AS sales
  FROM sheet_rows r JOIN head h USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Shopee_Product_') AND r.row_no > 0 AND len(r.cells) > 0
), typed AS (
  SELECT shop_id, period, item_id,
         CASE WHEN TRY_CAST(visit AS DECIMAL(38, 9)) = floor(TRY_CAST(visit AS DECIMAL(38, 9))) THEN CAST(TRY_CAST(visit AS DECIMAL(38, 9)) AS BIGINT) END AS visit,
         CASE WHEN TRY_CAST(cart AS DECIMAL(38, 9)) = floor(TRY_CAST(cart AS DECIMAL(38, 9))) THEN CAST(TRY_CAST(cart AS DECIMAL(38, 9)) AS BIGINT) END AS cart,
         CASE WHEN TRY_CAST(buyers AS DECIMAL(38, 9)) = floor(TRY_CAST(buyers AS DECIMAL(38, 9))) THEN CAST(TRY_CAST(buyers AS DECIMAL(38, 9)) AS BIGINT) END AS buyers,
         CASE WHEN isfinite(TRY_CAST(sales AS DOUBLE)) THEN TRY_CAST(sales AS DOUBLE) END AS sales
  FROM recs WHERE status IS DISTINCT FROM 'Deleted'
), totals AS (
  SELECT shop_id, period, item_id, CAST(count(*) AS BIGINT) AS variations,
         CAST(coalesce(sum(visit), 0) AS BIGINT) AS visitors, CAST(coalesce(sum(cart), 0) AS BIGINT) AS cart_visitors,
         CAST(coalesce(sum(buyers), 0) AS BIGINT) AS paid_buyers, coalesce(sum(sales), 0.0) AS paid_sales
  FROM typed GROUP BY ALL
)
SELECT shop_id AS Shop_ID, period AS Date, item_id AS Item_ID, variations AS Variations, visitors AS Visitors,
       cart_visitors AS Cart_Visitors, paid_buyers AS Paid_Buyers, paid_sales AS Paid_Sales,
       CASE WHEN visitors <> 0 THEN cart_visitors / visitors END AS Cart_Rate,
       CASE WHEN visitors <> 0 THEN paid_buyers / visitors END AS Paid_Rate
FROM totals
