-- Per buyer of each shop and channel: orders, first and last order dates, spend and repeat flag.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, username AS buyer, order_id, order_status AS status,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS d,
         TRY_CAST(regexp_replace(total_amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) AS amount
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  UNION ALL
  SELECT 'TikTok', shop_id, buyer_username, order_id, order_status,
         CAST(try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') AS DATE),
         TRY_CAST(regexp_replace(order_amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2))
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines)
), orders AS (
  SELECT shop_id, channel, buyer, order_id, min(d) AS d, max(amount) AS amount
  FROM lines
  WHERE buyer IS NOT NULL AND coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true)
  GROUP BY ALL
)
SELECT shop_id AS Shop_ID, channel AS Channel, buyer AS Buyer, CAST(count(*) AS BIGINT) AS Orders,
       min(d) AS First_Order_Date, max(d) AS Last_Order_Date,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS Spend, count(*) >= 2 AS Repeat
FROM orders
GROUP BY ALL
