-- The Date field (any case) of every JSON-object line of each file's latest staging, repaired and flagged.
WITH latest AS (
  SELECT * FROM staged_lines s
  WHERE staged_at = (SELECT max(staged_at) FROM staged_lines t WHERE t.source_file = s.source_file)
), objects AS (
  SELECT source_file, line_no, line,
         list_filter(json_keys(line), lambda k: lower(k) = 'date')[1] AS date_key
  FROM latest WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), dated AS (
  SELECT source_file, line_no,
         json_extract_string(line, '$."' || date_key || '"') AS text
  FROM objects WHERE date_key IS NOT NULL
), repaired AS (
  SELECT *, coalesce(
           CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(text, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(text, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(text, '%d-%m-%Y') AS DATE) END) AS d
  FROM dated
)
SELECT source_file AS Source_File, line_no AS Line_No, text AS Date_Text, d AS Date,
       text IS NOT NULL AND text <> '' AND d IS NULL AS Quarantined
FROM repaired
