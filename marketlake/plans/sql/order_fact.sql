-- Every order with its date, sold units and sales, and what was returned and refunded of it.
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
), orders AS (
  SELECT shop_id, channel, order_id, min(CAST(ts AS DATE)) AS day,
         bool_and(coalesce(lower(trim(status)) IN ('cancelled', 'canceled'), false)) AS cancelled,
         sum(units) FILTER (coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true) AND ts IS NOT NULL AND sales IS NOT NULL) AS units,
         sum(sales) FILTER (coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true) AND ts IS NOT NULL AND sales IS NOT NULL) AS sales
  FROM lines GROUP BY ALL
), returns AS (
  SELECT shop_id, channel, order_id,
         sum(CASE WHEN TRY_CAST(return_quantity AS DECIMAL(38, 9)) = floor(TRY_CAST(return_quantity AS DECIMAL(38, 9)))
                  THEN CAST(TRY_CAST(return_quantity AS DECIMAL(38, 9)) AS BIGINT) END) AS units,
         sum(CASE WHEN trim(refund_amount) <> '-'
                  THEN TRY_CAST(regexp_replace(refund_amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) END) AS refunded
  FROM return_requests GROUP BY ALL
)
SELECT o.shop_id AS Shop_ID, o.channel AS Channel, o.order_id AS Order_ID, o.day AS Order_Date, o.cancelled AS Cancelled,
       CAST(coalesce(o.units, 0) AS BIGINT) AS Units, CAST(coalesce(o.sales, 0) AS DECIMAL(18, 2)) AS Sales,
       CAST(coalesce(r.units, 0) AS BIGINT) AS Returned_Units, CAST(coalesce(r.refunded, 0) AS DECIMAL(18, 2)) AS Refunded
FROM orders o LEFT JOIN returns r ON o.shop_id = r.shop_id AND o.channel = r.channel AND o.order_id = r.order_id
