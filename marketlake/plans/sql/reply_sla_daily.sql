-- Daily reply-speed service levels per shop from answered Shopee chats.
WITH chats AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies
), parsed AS (
  SELECT shop_id,
         try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS ts,
         CASE WHEN regexp_matches(trim(response_time), '^[0-9]+:[0-9]+:[0-9]+$')
              THEN CAST(split_part(trim(response_time), ':', 1) AS DOUBLE) * 60
                   + CAST(split_part(trim(response_time), ':', 2) AS DOUBLE)
                   + CAST(split_part(trim(response_time), ':', 3) AS DOUBLE) / 60 END AS m
  FROM chats
)
SELECT shop_id AS Shop_ID, CAST(ts AS DATE) AS Responded_Date,
       CAST(count(*) AS BIGINT) AS Chats,
       CAST(count(m) AS BIGINT) AS Parsed,
       CAST(count(*) FILTER (WHERE m < 5) AS BIGINT) AS Within_5,
       CAST(count(*) FILTER (WHERE strftime(ts, '%H:%M:%S') BETWEEN '10:00:00' AND '19:00:00') AS BIGINT) AS In_Office_Hours,
       avg(m) AS Avg_Reply_Minutes,
       max(m) AS Max_Reply_Minutes
FROM parsed
WHERE ts IS NOT NULL
GROUP BY ALL
