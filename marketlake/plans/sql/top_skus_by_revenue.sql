-- Ten best SKUs by exact sales per shop, channel and month.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, sku, order_status AS status,
         try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts, quantity AS q, product_subtotal AS amount
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  UNION ALL
  SELECT 'TikTok', shop_id, seller_sku, order_status,
         try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S'), quantity, sku_subtotal_after_discount
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines)
  UNION ALL
  SELECT storefront, shop_id, seller_sku, status, try_strptime(trim(create_time), '%d %b %Y %H:%M'), '1', paid_price
  FROM unit_orders
), sold AS (
  SELECT channel, shop_id, sku, CAST(date_trunc('month', ts) AS DATE) AS month,
         CASE WHEN TRY_CAST(q AS DECIMAL(38, 9)) = floor(TRY_CAST(q AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(q AS DECIMAL(38, 9)) AS BIGINT) END AS units,
         TRY_CAST(regexp_replace(amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) AS sales
  FROM lines
  WHERE coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true) AND ts IS NOT NULL AND sku IS NOT NULL
), per_sku AS (
  SELECT shop_id, channel, month, sku, CAST(sum(sales) AS DECIMAL(18, 2)) AS sales, CAST(sum(units) AS BIGINT) AS units
  FROM sold WHERE sales IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, channel, month ORDER BY sales DESC, sku ASC) AS r FROM per_sku
)
SELECT shop_id AS Shop_ID, channel AS Channel, month AS Month, CAST(r AS INTEGER) AS Rank, sku AS SKU,
       sales AS Sales, units AS Units
FROM ranked WHERE r <= 10
