-- Answered chats per shop and file month, and those whose response time is not H:M:S.
WITH chats AS (
  SELECT DISTINCT ON (source_file, row_no) shop_id, source_file, response_time FROM chat_replies
)
SELECT shop_id AS Shop_ID,
       CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS _period,
       CAST(count(*) AS BIGINT) AS Chats,
       CAST(count(*) FILTER (WHERE response_time IS NULL OR NOT regexp_matches(trim(response_time), '^[0-9]+:[0-9]+:[0-9]+$')) AS BIGINT) AS Unparsed
FROM chats
GROUP BY ALL
