-- Each answered chat joined to every order line of its sender in the same shop and period, with labels.
WITH stop_words AS (SELECT ['yet', 'hello', 'assist', 'today', 'has', 'which', 'now', 'tell', 'from', 'try', 'ya', '1', '2', 'may', 'let', 'my', 'so', 'have', 'your', 'do', 'don''t', 'me', 'ask', 'us', 'our', 'take', 'really', 'about', 'waiting', 'soon', 'yes', 'please', 'how', 'what', 'where', 'when', 'can', 'hi', 'sorry', 'i', 'we', 'help', 'you', 'shopee', 'chat', 'content', 'type', 'not', 'supported', 'check', 'message', 'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'] AS words),
chats AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies
), c AS (
  SELECT sender, shop_id,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS ts,
         CASE WHEN regexp_matches(trim(response_time), '^[0-9]+:[0-9]+:[0-9]+$')
              THEN CAST(split_part(trim(response_time), ':', 1) AS DOUBLE) * 60
                   + CAST(split_part(trim(response_time), ':', 2) AS DOUBLE)
                   + CAST(split_part(trim(response_time), ':', 3) AS DOUBLE) / 60 END AS minutes,
         CASE WHEN responded_message IS NOT NULL THEN array_to_string(list_filter(string_split_regex(regexp_replace(lower(responded_message), '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g'), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '' AND NOT list_contains(stop_words.words, w)), ' ') END AS message
  FROM chats, stop_words
), o AS (
  SELECT username, shop_id, order_id, order_status, product_name, sku,
         CASE WHEN TRY_CAST(quantity AS DECIMAL(38, 9)) = floor(TRY_CAST(quantity AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(quantity AS DECIMAL(38, 9)) AS BIGINT) END AS quantity,
         TRY_CAST(total_amount AS DOUBLE) AS total_amount,
         CASE WHEN TRY_CAST(no_of_product_in_order AS DECIMAL(38, 9)) = floor(TRY_CAST(no_of_product_in_order AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(no_of_product_in_order AS DECIMAL(38, 9)) AS BIGINT) END AS n_products,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS created,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period
  FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  WHERE username IS NOT NULL
)
SELECT c.sender AS Sender, c.message AS Responded_Message, o.order_id AS Order_ID, o.order_status AS Order_Status,
       o.product_name AS Product_Name, o.sku AS SKU, o.quantity AS Quantity, o.total_amount AS Total_Amount,
       o.n_products AS No_of_product_in_order, strftime(c.ts, '%H:%M:%S') AS Responded_Timestamp_Time,
       CAST(c.ts AS DATE) AS Responded_Timestamp, c.minutes AS Reply_Minutes, o.created AS Order_Creation_Date,
       CASE WHEN c.minutes < 60 THEN 'Less than 1 hour' WHEN c.minutes BETWEEN 60 AND 119 THEN '1-2 hours'
            ELSE 'More than 2 hours' END AS Time_Reply,
       CASE WHEN o.created IS NULL THEN 'Haven''t ordered' WHEN o.created >= CAST(c.ts AS DATE) THEN 'Order After Chat'
            ELSE 'Order Before Chat' END AS Order_Response_Check,
       CASE WHEN strftime(c.ts, '%H:%M:%S') BETWEEN '10:00:00' AND '19:00:00' THEN 'Office Hours'
            ELSE 'Outside of Working Hours' END AS Office_Hour,
       CASE WHEN c.minutes < 5 THEN 'Within 5 minutes' ELSE 'More than 5 minutes' END AS Reply_5minutes,
       c.shop_id AS Shop_ID, c.period AS _period
FROM c LEFT JOIN o ON o.shop_id = c.shop_id AND o.period = c.period AND o.username = c.sender
