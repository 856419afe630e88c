-- Days from each converting chat to the buyer's earliest order on or after it, per shop and period.
WITH chats AS (SELECT DISTINCT ON (source_file, row_no) * FROM chat_replies),
c AS (
  SELECT source_file, row_no, shop_id, sender,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         CAST(try_strptime(responded_timestamp, '%d-%m-%Y %H:%M') AS DATE) AS d
  FROM chats
), o AS (
  SELECT DISTINCT shop_id, username,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         CAST(try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS DATE) AS d
  FROM shop_order_lines WHERE username IS NOT NULL
), lead AS (
  SELECT c.shop_id, c.period, c.source_file, c.row_no, date_diff('day', c.d, min(o.d)) AS lead_days
  FROM c JOIN o ON o.shop_id = c.shop_id AND o.period = c.period AND o.username = c.sender AND o.d >= c.d
  WHERE c.d IS NOT NULL
  GROUP BY c.shop_id, c.period, c.source_file, c.row_no, c.d
)
SELECT shop_id AS Shop_ID, period AS _period, CAST(lead_days AS INTEGER) AS Lead_Days, CAST(count(*) AS BIGINT) AS Chats
FROM lead GROUP BY ALL
