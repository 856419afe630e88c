-- Lines and distinct orders per channel, shop, creation month and normalised status.
WITH lines AS (
  SELECT 'Shopee' AS channel, shop_id, order_id, order_status AS status,
         try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  UNION ALL
  SELECT 'TikTok', shop_id, order_id, order_status,
         try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S')
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines)
  UNION ALL
  SELECT storefront, shop_id, order_number, status, try_strptime(trim(create_time), '%d %b %Y %H:%M')
  FROM unit_orders
)
SELECT channel AS Channel, shop_id AS Shop_ID, CAST(date_trunc('month', ts) AS DATE) AS Month,
       lower(trim(status)) AS Status, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS Orders
FROM lines
GROUP BY ALL
