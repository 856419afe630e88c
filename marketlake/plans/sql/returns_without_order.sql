-- Return requests whose order id is not among the same shop's orders of that channel.
WITH orders AS (
  SELECT DISTINCT 'Shopee' AS channel, shop_id, order_id FROM shop_order_lines
  UNION
  SELECT DISTINCT 'TikTok', shop_id, order_id FROM tiktok_order_lines
  UNION
  SELECT DISTINCT storefront, shop_id, order_number FROM unit_orders
)
SELECT r.channel AS Channel, r.shop_id AS Shop_ID, r.order_id AS Order_ID, CAST(count(*) AS BIGINT) AS Returns
FROM return_requests r
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.channel = r.channel AND o.shop_id = r.shop_id AND o.order_id = r.order_id)
GROUP BY ALL
