-- Creators of each shop ranked by weekly video GMV over the linked and affiliate account reports.
WITH files AS (
  SELECT * FROM sheet_rows
  WHERE starts_with(source_file, 'TikTok_Linked_Account_') OR starts_with(source_file, 'TikTok_Affiliate_Account_')
), head AS (
  SELECT source_file, sheet,
         max(CASE WHEN row_no = 2 THEN cells END) AS h,
         max(CASE WHEN row_no = 0 THEN regexp_replace(regexp_extract(cells[1], ' ~ ([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') END) AS tail
  FROM files GROUP BY ALL
), recs AS (
  SELECT nullif(regexp_extract(r.source_file, '^TikTok_(?:Linked|Affiliate)_Account_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         CASE WHEN regexp_matches(h.tail, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(h.tail, '%Y-%m-%d') AS DATE) END AS recorded,
         nullif(r.cells[list_position(h.h, 'Creator ID')], '--') AS creator,
         nullif(r.cells[list_position(h.h, 'VV')], '--') AS vv,
         nullif(r.cells[list_position(h.h, 'Shoppable video attributed GMV (S$)')], '--') AS gmv
  FROM files r JOIN head h USING (source_file, sheet)
  WHERE r.row_no > 2 AND len(r.cells) > 0 AND h.h IS NOT NULL
), typed AS (
  SELECT shop_id, recorded, creator,
         CASE WHEN TRY_CAST(vv AS DECIMAL(38, 9)) = floor(TRY_CAST(vv AS DECIMAL(38, 9))) THEN CAST(TRY_CAST(vv AS DECIMAL(38, 9)) AS BIGINT) END AS views,
         CASE WHEN isfinite(TRY_CAST(gmv AS DOUBLE)) THEN TRY_CAST(gmv AS DOUBLE) END AS gmv
  FROM recs
), per_creator AS (
  SELECT shop_id, recorded, creator, CAST(count(*) AS BIGINT) AS videos,
         CAST(coalesce(sum(views), 0) AS BIGINT) AS views, coalesce(sum(gmv), 0.0) AS gmv
  FROM typed GROUP BY ALL
)
SELECT shop_id AS Shop_ID, recorded AS Recorded_Date, creator AS Creator_ID, videos AS Videos, views AS Views, gmv AS GMV,
       CAST(row_number() OVER (PARTITION BY shop_id, recorded ORDER BY gmv DESC, creator ASC NULLS FIRST) AS INTEGER) AS Rank
FROM per_creator
