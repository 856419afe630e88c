-- Outcome of every line of each routed file's latest staging against its declared table.
WITH latest AS (
  SELECT * FROM staged_lines s
  WHERE staged_at = (SELECT max(staged_at) FROM staged_lines t WHERE t.source_file = s.source_file)
), tables AS (
  SELECT DISTINCT table_name, table_no FROM table_contracts
), routes AS (
  SELECT f.source_file, arg_min(t.table_name, t.table_no) AS table_name
  FROM (SELECT DISTINCT source_file FROM latest) f JOIN tables t ON strpos(f.source_file, t.table_name) > 0
  GROUP BY f.source_file
), lines AS (
  SELECT l.source_file, l.line_no, l.line, r.table_name,
         CASE WHEN json_valid(l.line) AND json_type(l.line) = 'OBJECT' THEN json_keys(l.line) END AS keys
  FROM latest l JOIN routes r USING (source_file)
), date_field AS (
  SELECT source_file, line_no,
         json_type(line, '$."' || list_filter(keys, lambda k: lower(k) = 'date')[1] || '"') AS t,
         json_extract_string(line, '$."' || list_filter(keys, lambda k: lower(k) = 'date')[1] || '"') AS text
  FROM lines WHERE keys IS NOT NULL AND len(list_filter(keys, lambda k: lower(k) = 'date')) > 0
), quarantine AS (
  SELECT source_file, line_no, text,
         t = 'VARCHAR' AND text <> '' AND coalesce(
           CASE WHEN regexp_matches(text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(text, '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(text, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$') THEN CAST(try_strptime(text, '%d-%m-%Y') AS DATE) END) IS NULL AS q
  FROM date_field
), fields AS (
  SELECT l.source_file, l.line_no, c.position, c.column_name, upper(c.data_type) AS dt, upper(c.mode) = 'REQUIRED' AS req,
         json_type(l.line, '$."' || list_filter(l.keys, lambda k: lower(k) = lower(c.column_name))[1] || '"') AS t,
         json_extract_string(l.line, '$."' || list_filter(l.keys, lambda k: lower(k) = lower(c.column_name))[1] || '"') AS text,
         len(list_filter(l.keys, lambda k: lower(k) = lower(c.column_name))) > 0 AS has_key
  FROM lines l JOIN table_contracts c ON c.table_name = l.table_name
  WHERE l.keys IS NOT NULL
), field_errors AS (
  SELECT source_file, line_no, position,
         CASE WHEN NOT has_key OR t = 'NULL' OR t IS NULL THEN CASE WHEN req THEN 'missing required ' || column_name END
              WHEN NOT (CASE dt
                WHEN 'STRING' THEN t NOT IN ('OBJECT', 'ARRAY')
                WHEN 'INTEGER' THEN t NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                     AND coalesce(TRY_CAST(text AS DECIMAL(38, 9)) = floor(TRY_CAST(text AS DECIMAL(38, 9))), false)
                WHEN 'FLOAT' THEN t NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                     AND coalesce(NOT isnan(TRY_CAST(text AS DOUBLE)) AND NOT isinf(TRY_CAST(text AS DOUBLE)), false)
                WHEN 'DATE' THEN t = 'VARCHAR' AND (
                     (regexp_matches(text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AND try_strptime(text, '%Y-%m-%d') IS NOT NULL)
                     OR (lower(column_name) = 'date' AND regexp_matches(text, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
                         AND try_strptime(text, '%d-%m-%Y') IS NOT NULL))
                WHEN 'TIME' THEN t = 'VARCHAR' AND regexp_matches(text, '^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](\.[0-9]{1,6})?$')
                ELSE true END)
              THEN column_name || ' is not ' || dt END AS err
  FROM fields
), undeclared AS (
  SELECT l.source_file, l.line_no,
         list_filter(l.keys, lambda k: NOT list_contains(d.names, lower(k))) AS extra
  FROM lines l JOIN (SELECT table_name, list(lower(column_name)) AS names FROM table_contracts GROUP BY table_name) d
    ON d.table_name = l.table_name
  WHERE l.keys IS NOT NULL
), errors AS (
  SELECT l.source_file, l.line_no, l.table_name,
         CASE WHEN l.keys IS NULL THEN 'not a JSON object'
              ELSE nullif(concat_ws('; ',
                     CASE WHEN len(u.extra) > 0 THEN 'undeclared field ' || array_to_string(u.extra, ',') END,
                     (SELECT string_agg(e.err, '; ' ORDER BY e.position) FROM field_errors e
                      WHERE e.source_file = l.source_file AND e.line_no = l.line_no AND e.err IS NOT NULL)), '') END AS err,
         coalesce(q.q, false) AS quarantined, q.text AS date_text
  FROM lines l
  LEFT JOIN undeclared u USING (source_file, line_no)
  LEFT JOIN quarantine q USING (source_file, line_no)
), budget AS (
  SELECT *, count(*) FILTER (WHERE NOT quarantined AND err IS NOT NULL) OVER (PARTITION BY source_file) AS bad FROM errors
)
SELECT source_file AS Source_File, line_no AS Line_No, table_name AS Table_Name,
       CASE WHEN quarantined THEN 'quarantined' WHEN err IS NOT NULL THEN 'rejected'
            WHEN bad > 10 THEN 'file_rejected' ELSE 'accepted' END AS Outcome,
       CASE WHEN quarantined THEN 'invalid Date ' || coalesce(date_text, '') WHEN err IS NOT NULL THEN err
            WHEN bad > 10 THEN 'file has ' || bad || ' bad lines' END AS Reason
FROM budget
