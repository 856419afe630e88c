-- Each staged file with the lowest-numbered declared table whose name occurs in it.
WITH files AS (SELECT DISTINCT source_file FROM staged_lines),
tables AS (SELECT DISTINCT table_name, table_no FROM table_contracts),
matches AS (
  SELECT f.source_file, t.table_name, t.table_no
  FROM files f JOIN tables t ON strpos(f.source_file, t.table_name) > 0
)
SELECT f.source_file AS Source_File, arg_min(m.table_name, m.table_no) AS Table_Name
FROM files f LEFT JOIN matches m ON m.source_file = f.source_file
GROUP BY f.source_file
