-- Share of answered chats followed, on or after the chat date, by an order of the same buyer, shop and period.
WITH chats AS (SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies),
c AS (
  SELECT source_file, row_no, shop_id, sender,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         CAST(try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS DATE) AS d,
         CASE WHEN regexp_matches(trim(response_time), '^[0-9]+:[0-9]+:[0-9]+$')
              THEN CAST(split_part(trim(response_time), ':', 1) AS DOUBLE) * 60
                   + CAST(split_part(trim(response_time), ':', 2) AS DOUBLE)
                   + CAST(split_part(trim(response_time), ':', 3) AS DOUBLE) / 60 END AS m
  FROM chats
), o AS (
  SELECT DISTINCT shop_id, username,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS d
  FROM shop_order_lines WHERE username IS NOT NULL
), flagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM o WHERE o.shop_id = c.shop_id AND o.period = c.period AND o.username = c.sender
                      AND o.d >= c.d) AS converted,
         CASE WHEN m < 60 THEN 'Less than 1 hour' WHEN m BETWEEN 60 AND 119 THEN '1-2 hours' ELSE 'More than 2 hours' END AS bucket
  FROM c
)
SELECT shop_id AS Shop_ID, period AS _period, bucket AS Time_Reply, CAST(count(*) AS BIGINT) AS Chats,
       CAST(count(*) FILTER (WHERE coalesce(converted, false)) AS BIGINT) AS Converted,
       count(*) FILTER (WHERE coalesce(converted, false)) / count(*) AS Conversion_Rate
FROM flagged GROUP BY ALL
