-- Monthly TikTok shipping fees per shop, each order once at its largest line values.
WITH lines AS (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines),
orders AS (
  SELECT shop_id, order_id,
         min(CAST(try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') AS DATE)) AS d,
         max(TRY_CAST(regexp_replace(original_shipping_fee, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2))) AS o,
         max(TRY_CAST(regexp_replace(shipping_fee_seller_discount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2))) AS sd,
         max(TRY_CAST(regexp_replace(shipping_fee_platform_discount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2))) AS pd,
         max(TRY_CAST(regexp_replace(shipping_fee_after_discount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2))) AS p
  FROM lines
  WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
  GROUP BY ALL
)
SELECT shop_id AS Shop_ID, CAST(date_trunc('month', d) AS DATE) AS Month, CAST(count(*) AS BIGINT) AS Orders,
       CAST(sum(o) AS DECIMAL(18, 2)) AS Original_Shipping, CAST(sum(sd) AS DECIMAL(18, 2)) AS Seller_Discount,
       CAST(sum(pd) AS DECIMAL(18, 2)) AS Platform_Discount, CAST(sum(p) AS DECIMAL(18, 2)) AS Paid_Shipping
FROM orders GROUP BY ALL
