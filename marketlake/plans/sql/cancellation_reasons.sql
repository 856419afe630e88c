-- Distinct cancelled orders per channel, shop and cancellation reason.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, order_id, order_status AS status, cancel_reason FROM shop_order_lines
  UNION ALL
  SELECT 'TikTok', shop_id, order_id, order_status, cancel_reason FROM tiktok_order_lines
)
SELECT channel AS Channel, shop_id AS Shop_ID, cancel_reason AS Cancel_Reason,
       CAST(count(DISTINCT order_id) AS BIGINT) AS Orders
FROM lines
WHERE lower(trim(status)) IN ('cancelled', 'canceled')
GROUP BY ALL
