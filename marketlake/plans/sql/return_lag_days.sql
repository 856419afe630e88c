-- Days from order to return request per channel; the order date falls back to the earliest line date of the order export.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, order_id, try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts
  FROM shop_order_lines
  UNION ALL
  SELECT 'TikTok', shop_id, order_id, try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S')
  FROM tiktok_order_lines
  UNION ALL
  SELECT storefront, shop_id, order_number, try_strptime(trim(create_time), '%d %b %Y %H:%M') FROM unit_orders
), first_line AS (
  SELECT channel, shop_id, order_id, min(CAST(ts AS DATE)) AS d FROM lines WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT channel, shop_id, order_id,
         CAST(CASE WHEN channel = 'Shopee' THEN try_strptime(order_time, '%Y-%m-%d %H:%M')
                   WHEN channel = 'TikTok' THEN try_strptime(trim(replace(order_time, chr(9), '')), '%d/%m/%Y %H:%M:%S')
                   WHEN channel IN ('Lazada', 'Lazada Mall') THEN try_strptime(trim(order_time), '%d %b %Y %H:%M') END AS DATE) AS ordered,
         CAST(CASE WHEN channel = 'Shopee' THEN try_strptime(requested_time, '%Y-%m-%d %H:%M')
                   WHEN channel = 'TikTok' THEN try_strptime(trim(replace(requested_time, chr(9), '')), '%d/%m/%Y %H:%M:%S')
                   WHEN channel IN ('Lazada', 'Lazada Mall') THEN try_strptime(trim(requested_time), '%d %b %Y %H:%M') END AS DATE) AS requested
  FROM return_requests
)
SELECT r.channel AS Channel, CAST(r.requested - coalesce(r.ordered, f.d) AS INTEGER) AS Lag_Days, CAST(count(*) AS BIGINT) AS Returns
FROM r LEFT JOIN first_line f ON r.channel = f.channel AND r.shop_id = f.shop_id AND r.order_id = f.order_id
WHERE r.requested IS NOT NULL AND coalesce(r.ordered, f.d) IS NOT NULL
GROUP BY ALL
