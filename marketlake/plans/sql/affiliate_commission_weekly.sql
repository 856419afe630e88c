-- Weekly affiliate videos, GMV, items sold, refunded GMV and estimated commission per shop and creator.
WITH files AS (
  SELECT * FROM sheet_rows WHERE starts_with(source_file, 'TikTok_Affiliate_Video_')
), head AS (
  SELECT source_file, sheet,
         list_transform(max(CASE WHEN row_no = 2 THEN cells END),
                        lambda k: array_to_string(list_transform(string_split_regex(trim(replace(k, '.', '')), '\s+'),
                                                            lambda w: upper(w[1]) || w[2:]), '_')) AS h,
         max(CASE WHEN row_no = 0 THEN regexp_replace(regexp_extract(cells[1], ' ~ ([\s\S]*)$', 1), '^\s+|\s+$', '', 'g') END) AS tail
  FROM files GROUP BY ALL
), recs AS (
  SELECT nullif(regexp_extract(r.source_file, '^TikTok_Affiliate_Video_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         CASE WHEN regexp_matches(h.tail, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(h.tail, '%Y-%m-%d') AS DATE) END AS recorded,
         r.cells[list_position(h.h, 'Creator_Username')] AS creator,
         r.cells[list_position(h.h, 'GMV')] AS gmv, r.cells[list_position(h.h, 'Affiliate_Items_Sold')] AS items,
         r.cells[list_position(h.h, 'Affiliate_Refunded_GMV')] AS refunded, r.cells[list_position(h.h, 'Est_Commission')] AS commission
  FROM files r JOIN head h USING (source_file, sheet)
  WHERE r.row_no > 2 AND len(r.cells) > 0 AND h.h IS NOT NULL
), typed AS (
  SELECT shop_id, recorded, creator,
         coalesce(CASE WHEN isfinite(TRY_CAST(gmv AS DOUBLE)) THEN TRY_CAST(gmv AS DOUBLE) END, 0.0) AS gmv,
         coalesce(CASE WHEN TRY_CAST(items AS DECIMAL(38, 9)) = floor(TRY_CAST(items AS DECIMAL(38, 9)))
                       THEN CAST(TRY_CAST(items AS DECIMAL(38, 9)) AS BIGINT) END, 0) AS items,
         coalesce(CASE WHEN isfinite(TRY_CAST(refunded AS DOUBLE)) THEN TRY_CAST(refunded AS DOUBLE) END, 0.0) AS refunded,
         coalesce(CASE WHEN isfinite(TRY_CAST(commission AS DOUBLE)) THEN TRY_CAST(commission AS DOUBLE) END, 0.0) AS commission
  FROM recs
)
SELECT shop_id AS Shop_ID, recorded AS Recorded_Date, creator AS Creator_Username, CAST(count(*) AS BIGINT) AS Videos,
       sum(gmv) AS GMV, CAST(sum(items) AS BIGINT) AS Items_Sold, sum(refunded) AS Refunded_GMV, sum(commission) AS Est_Commission
FROM typed GROUP BY ALL
