-- Recorded date of each weekly video report: the yyyy-MM-dd after ' ~ ' in row 0's first cell.
WITH files AS (
  SELECT source_file, row_no, cells FROM sheet_rows
  WHERE starts_with(source_file, 'TikTok_Linked_Account_') OR starts_with(source_file, 'TikTok_Affiliate_Account_')
     OR starts_with(source_file, 'TikTok_Product_Video_') OR starts_with(source_file, 'TikTok_Affiliate_Video_')
), banner AS (
  SELECT source_file,
         regexp_replace(regexp_extract(cells[1], ' ~ ([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') AS tail
  FROM files WHERE row_no = 0
)
SELECT f.source_file AS Source_File,
       max(CASE WHEN regexp_matches(b.tail, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(b.tail, '%Y-%m-%d') AS DATE) END) AS Recorded_Date
FROM (SELECT DISTINCT source_file FROM files) f LEFT JOIN banner b USING (source_file)
GROUP BY f.source_file
