-- Reply speed of answered Shopee chats by hour of the answer, per shop.
WITH chats AS (SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies),
parsed AS (
  SELECT shop_id, try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS ts,
         CASE WHEN regexp_matches(trim(response_time), '^[0-9]+:[0-9]+:[0-9]+$')
              THEN CAST(split_part(trim(response_time), ':', 1) AS DOUBLE) * 60
                   + CAST(split_part(trim(response_time), ':', 2) AS DOUBLE)
                   + CAST(split_part(trim(response_time), ':', 3) AS DOUBLE) / 60 END AS m
  FROM chats
)
SELECT shop_id AS Shop_ID, CAST(hour(ts) AS INTEGER) AS Hour, CAST(count(*) AS BIGINT) AS Chats,
       avg(m) AS Avg_Reply_Minutes, CAST(count(*) FILTER (WHERE m < 5) AS BIGINT) AS Within_5
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
