-- Days between consecutive orders of each buyer, counted per shop, channel and gap.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, username AS buyer, order_id, order_status AS status,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS d
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  UNION ALL
  SELECT 'TikTok', shop_id, buyer_username, order_id, order_status,
         CAST(try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') AS DATE)
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines)
), orders AS (
  SELECT shop_id, channel, buyer, order_id, min(d) AS d FROM lines
  WHERE buyer IS NOT NULL AND coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true)
  GROUP BY ALL
), gaps AS (
  SELECT shop_id, channel,
         date_diff('day', lag(d) OVER (PARTITION BY shop_id, channel, buyer ORDER BY d), d) AS gap
  FROM orders WHERE d IS NOT NULL
)
SELECT shop_id AS Shop_ID, channel AS Channel, CAST(gap AS INTEGER) AS Gap_Days, CAST(count(*) AS BIGINT) AS Gaps
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
