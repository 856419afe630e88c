-- Lazada order-and-SKU groups sold at more than one unit price, with the price the first unit kept.
WITH u AS (
  SELECT *, try_strptime(trim(create_time), '%d %b %Y %H:%M') AS ts, TRY_CAST(unit_price AS DOUBLE) AS price,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period
  FROM unit_orders WHERE seller_sku IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY storefront, shop_id, period, order_number, seller_sku
                               ORDER BY ts ASC NULLS LAST, row_no, source_file, order_item_id) AS k
  FROM u
)
SELECT storefront AS Storefront, shop_id AS Shop_ID, period AS _period, order_number AS Order_ID, seller_sku AS SKU,
       CAST(count(*) AS BIGINT) AS Units, min(price) AS Min_Price, max(price) AS Max_Price,
       max(CASE WHEN k = 1 THEN price END) AS First_Price
FROM ranked GROUP BY ALL HAVING count(DISTINCT price) >= 2
