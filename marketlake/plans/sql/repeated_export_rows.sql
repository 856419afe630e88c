-- Rows, distinct file positions and repeats per raw export file.
SELECT Table_Name, Source_File, Rows, Distinct_Rows, Rows - Distinct_Rows AS Repeated FROM (
  SELECT 'shop_order_lines' AS Table_Name, source_file AS Source_File, CAST(count(*) AS BIGINT) AS Rows, CAST(count(DISTINCT row_no) AS BIGINT) AS Distinct_Rows FROM shop_order_lines GROUP BY ALL
  UNION ALL
  SELECT 'tiktok_order_lines', source_file, count(*), count(DISTINCT row_no) FROM tiktok_order_lines GROUP BY ALL
  UNION ALL
  SELECT 'unit_orders', source_file, count(*), count(DISTINCT row_no) FROM unit_orders GROUP BY ALL
  UNION ALL
  SELECT 'return_requests', source_file, count(*), count(DISTINCT row_no) FROM return_requests GROUP BY ALL
  UNION ALL
  SELECT 'chat_replies', source_file, count(*), count(DISTINCT row_no) FROM chat_replies GROUP BY ALL
)
