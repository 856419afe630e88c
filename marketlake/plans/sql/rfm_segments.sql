-- Recency, frequency and monetary scores 1-5 per buyer within each shop and channel.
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
), buyers AS (
  SELECT shop_id, channel, buyer, CAST(date_diff('day', max(d), DATE '2025-01-01') AS INTEGER) AS recency,
         CAST(count(*) AS BIGINT) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS monetary
  FROM orders GROUP BY ALL
), ranked AS (
  SELECT *,
         rank() OVER (PARTITION BY shop_id, channel ORDER BY recency DESC NULLS FIRST) AS rr,
         rank() OVER (PARTITION BY shop_id, channel ORDER BY frequency ASC) AS fr,
         rank() OVER (PARTITION BY shop_id, channel ORDER BY monetary ASC) AS mr,
         count(*) OVER (PARTITION BY shop_id, channel) AS n
  FROM buyers
)
SELECT shop_id AS Shop_ID, channel AS Channel, buyer AS Buyer, recency AS Recency_Days,
       frequency AS Frequency, monetary AS Monetary,
       CAST(least(5, 1 + floor(5 * CASE WHEN n > 1 THEN (rr - 1) / (n - 1) ELSE 0 END)) AS INTEGER) AS R_Score,
       CAST(least(5, 1 + floor(5 * CASE WHEN n > 1 THEN (fr - 1) / (n - 1) ELSE 0 END)) AS INTEGER) AS F_Score,
       CAST(least(5, 1 + floor(5 * CASE WHEN n > 1 THEN (mr - 1) / (n - 1) ELSE 0 END)) AS INTEGER) AS M_Score
FROM ranked
