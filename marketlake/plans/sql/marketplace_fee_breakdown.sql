-- Monthly Shopee order totals and fees per shop, each order once at its largest line values.
WITH lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines
), orders AS (
  SELECT shop_id, order_id,
         min(CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE)) AS d,
         max(TRY_CAST(total_amount AS DECIMAL(18, 2))) AS g,
         max(TRY_CAST(commission_fee AS DECIMAL(18, 2))) AS c,
         max(TRY_CAST(service_fee AS DECIMAL(18, 2))) AS s,
         max(TRY_CAST(transaction_fee AS DECIMAL(18, 2))) AS t
  FROM lines
  WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
  GROUP BY ALL
)
SELECT shop_id AS Shop_ID, CAST(date_trunc('month', d) AS DATE) AS Month, CAST(count(*) AS BIGINT) AS Orders,
       CAST(sum(g) AS DECIMAL(18, 2)) AS Gross, CAST(sum(c) AS DECIMAL(18, 2)) AS Commission,
       CAST(sum(s) AS DECIMAL(18, 2)) AS Service, CAST(sum(t) AS DECIMAL(18, 2)) AS Transaction,
       CASE WHEN sum(g) <> 0 THEN CAST((sum(c) + sum(s) + sum(t)) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END AS Fee_Rate
FROM orders
GROUP BY ALL
