-- Lazada units collapsed to one row per storefront, shop, period, order and SKU; values of the first unit.
WITH u AS (
  SELECT *,
         try_strptime(trim(create_time), '%d %b %Y %H:%M') AS ts,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period
  FROM unit_orders WHERE seller_sku IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY storefront, shop_id, period, order_number, seller_sku
                            ORDER BY ts ASC NULLS LAST, row_no, source_file, order_item_id) AS k,
         count(*) OVER (PARTITION BY storefront, shop_id, period, order_number, seller_sku) AS n
  FROM u
)
SELECT order_number AS Order_ID, seller_sku AS SKU, delivery_type AS Delivery_Type, CAST(ts AS DATE) AS Creation_Date,
       strftime(ts, '%H:%M:%S') AS Creation_Time, customer_name AS Customer_Name, pay_method AS Pay_Method,
       TRY_CAST(paid_price AS DOUBLE) AS Paid_Price, TRY_CAST(unit_price AS DOUBLE) AS Unit_Price,
       TRY_CAST(seller_discount_total AS DOUBLE) AS Seller_Discount_Total, TRY_CAST(shipping_fee AS DOUBLE) AS Shipping_Fee,
       item_name AS Item_Name, status AS Status, bfd_return_initiator AS bfd_Return_Initiator, bfd_reason AS bfd_Reason,
       CAST(n AS BIGINT) AS Quantity, storefront AS Storefront, shop_id AS Shop_ID, period AS _period
FROM ranked WHERE k = 1
