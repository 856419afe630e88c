-- Lazada and Lazada Mall returns as a typed nine-column table with order and return dates.
SELECT order_id AS Order_ID,
       CAST(try_strptime(trim(order_time), '%d %b %Y %H:%M') AS DATE) AS Order_Date,
       CAST(try_strptime(trim(requested_time), '%d %b %Y %H:%M') AS DATE) AS Return_Order_Date,
       sku AS Seller_SKU_ID, product_name AS Item_Name, order_amount AS Paid_Price_Shipping_Fee,
       TRY_CAST(refund_amount AS DOUBLE) AS Refund_Amount, return_reason AS Return_Reason, return_status AS Status,
       channel AS Storefront, shop_id AS Shop_ID,
       CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS _period,
       source_file AS _file, row_no AS _row
FROM return_requests WHERE channel IN ('Lazada', 'Lazada Mall')
