-- Shopee order lines per shop and file month, and those created in an earlier month.
WITH lines AS (
  SELECT DISTINCT ON (source_file, row_no) shop_id, source_file, order_creation_date
  FROM shop_order_lines
), typed AS (
  SELECT shop_id AS Shop_ID,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS _period,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS created
  FROM lines
)
SELECT Shop_ID, _period, CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(*) FILTER (WHERE date_trunc('month', created) < _period) AS BIGINT) AS Late_Lines
FROM typed
GROUP BY Shop_ID, _period
