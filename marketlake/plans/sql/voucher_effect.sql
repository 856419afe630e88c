-- Shopee orders with and without a seller voucher: count and mean order value per shop and month.
WITH lines AS (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines),
orders AS (
  SELECT shop_id, order_id,
         min(CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE)) AS d,
         max(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS v,
         bool_or(coalesce(regexp_replace(voucher_code, '^\s+|\s+$', '', 'g') <> '', false)) AS has_voucher
  FROM lines
  WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
  GROUP BY ALL
)
SELECT shop_id AS Shop_ID, CAST(date_trunc('month', d) AS DATE) AS Month, has_voucher AS Has_Voucher,
       CAST(count(*) AS BIGINT) AS Orders, CAST(avg(v) AS DOUBLE) AS Avg_Order_Value
FROM orders GROUP BY ALL
