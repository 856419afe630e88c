-- Orders at their earliest parsed creation time, by weekday (1 Monday) and hour, per channel.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, order_id, try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts FROM shop_order_lines
  UNION ALL
  SELECT 'TikTok', shop_id, order_id, try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') FROM tiktok_order_lines
  UNION ALL
  SELECT storefront, shop_id, order_number, try_strptime(trim(create_time), '%d %b %Y %H:%M') FROM unit_orders
), orders AS (
  SELECT channel, shop_id, order_id, min(ts) AS ts FROM lines WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT channel AS Channel, CAST(isodow(ts) AS INTEGER) AS Weekday, CAST(hour(ts) AS INTEGER) AS Hour,
       CAST(count(*) AS BIGINT) AS Orders
FROM orders
GROUP BY ALL
