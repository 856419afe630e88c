-- Daily orders, units and exact sales per shop and channel over sold (not cancelled) lines.
WITH shopee AS (
  SELECT DISTINCT ON (source_file, row_no)
         'Shopee' AS channel, shop_id, order_id, order_status AS status,
         try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts,
         quantity AS q, product_subtotal AS amount
  FROM shop_order_lines
), tiktok AS (
  SELECT DISTINCT ON (source_file, row_no)
         'TikTok' AS channel, shop_id, order_id, order_status AS status,
         try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') AS ts,
         quantity AS q, sku_subtotal_after_discount AS amount
  FROM tiktok_order_lines
), lazada AS (
  SELECT storefront AS channel, shop_id, order_number AS order_id, status,
         try_strptime(trim(create_time), '%d %b %Y %H:%M') AS ts, '1' AS q, paid_price AS amount
  FROM unit_orders
), lines AS (
  SELECT channel, shop_id, order_id, status, ts,
         CASE WHEN TRY_CAST(q AS DECIMAL(38, 9)) = floor(TRY_CAST(q AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(q AS DECIMAL(38, 9)) AS BIGINT) END AS units,
         TRY_CAST(regexp_replace(amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) AS sales
  FROM (SELECT * FROM shopee UNION ALL SELECT * FROM tiktok UNION ALL SELECT * FROM lazada)
)
SELECT shop_id AS Shop_ID, channel AS Channel, CAST(ts AS DATE) AS Date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS Orders,
       CAST(sum(units) AS BIGINT) AS Units,
       CAST(sum(sales) AS DECIMAL(18, 2)) AS Sales
FROM lines
WHERE coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true)
  AND ts IS NOT NULL AND sales IS NOT NULL
GROUP BY ALL
