-- Distinct buyers of each first-order month ordering again 0..11 months later.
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
), months AS (
  SELECT DISTINCT shop_id, channel, buyer, date_trunc('month', d) AS m FROM orders WHERE d IS NOT NULL
), cohorts AS (
  SELECT *, min(m) OVER (PARTITION BY shop_id, channel, buyer) AS c FROM months
)
SELECT shop_id AS Shop_ID, channel AS Channel, CAST(c AS DATE) AS Cohort_Month,
       CAST(date_diff('month', c, m) AS INTEGER) AS Month_Offset, CAST(count(*) AS BIGINT) AS Buyers
FROM cohorts WHERE date_diff('month', c, m) BETWEEN 0 AND 11 GROUP BY ALL
