-- Chat senders who never placed a Shopee order with the shop, with chats and first chat date.
WITH chats AS (SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies)
SELECT shop_id AS Shop_ID, sender AS Sender, CAST(count(*) AS BIGINT) AS Chats,
       min(CAST(try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS DATE)) AS First_Chat_Date
FROM chats c
WHERE NOT EXISTS (SELECT 1 FROM shop_order_lines o WHERE o.shop_id = c.shop_id AND o.username = c.sender)
GROUP BY ALL
