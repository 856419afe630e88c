-- Every non-null data cell of the known report workbooks with its header text; repeated headers get .1, .2.
WITH layout AS (
  SELECT source_file, sheet, row_no, cells,
         CASE WHEN starts_with(source_file, 'Laz_Mall_Key_Metrics_') OR starts_with(source_file, 'Laz_Mall_Chat_')
                OR starts_with(source_file, 'Laz_Key_Metrics_') OR starts_with(source_file, 'Laz_Chat_')
                OR starts_with(source_file, 'Laz_Mall_Product_') OR starts_with(source_file, 'Laz_Product_') THEN 5
              WHEN starts_with(source_file, 'TikTok_Key_Metrics_') THEN 4
              WHEN starts_with(source_file, 'Shopee_Key_Metrics_') OR starts_with(source_file, 'Shopee_Sales_Overview_')
                OR starts_with(source_file, 'Shopee_Traffic_') THEN 3
              WHEN starts_with(source_file, 'TikTok_Linked_Account_') OR starts_with(source_file, 'TikTok_Affiliate_Account_')
                OR starts_with(source_file, 'TikTok_Product_Video_') OR starts_with(source_file, 'TikTok_Affiliate_Video_') THEN 2
              WHEN starts_with(source_file, 'Shopee_Chat_') OR starts_with(source_file, 'Shopee_Product_')
                OR starts_with(source_file, 'Dim_Product_') OR starts_with(source_file, 'Overwrite_Vietful_Inventory_')
                OR starts_with(source_file, 'Overwrite_Dim_Combo_') OR starts_with(source_file, 'Outbound_Vietful_') THEN 0
         END AS hr,
         (starts_with(source_file, 'Laz_Key_Metrics_') OR starts_with(source_file, 'Laz_Mall_Key_Metrics_')
          OR starts_with(source_file, 'Laz_Chat_') OR starts_with(source_file, 'Laz_Mall_Chat_')) AND row_no IN (6, 7) AS skip
  FROM sheet_rows
), header_cells AS (
  SELECT source_file, sheet, h.pos, h.name,
         count(*) OVER (PARTITION BY source_file, sheet, h.name ORDER BY h.pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS seen
  FROM (SELECT source_file, sheet, unnest(cells) AS name, generate_subscripts(cells, 1) AS pos
        FROM layout WHERE hr IS NOT NULL AND row_no = hr) h
), names AS (
  SELECT source_file, sheet, pos, CASE WHEN seen > 0 THEN name || '.' || seen ELSE name END AS column_name
  FROM header_cells WHERE name IS NOT NULL
), data_cells AS (
  SELECT source_file, sheet, row_no, unnest(cells) AS value, generate_subscripts(cells, 1) AS pos
  FROM layout WHERE hr IS NOT NULL AND row_no > hr AND NOT skip AND len(cells) > 0
)
SELECT d.source_file AS Source_File, d.sheet AS Sheet, d.row_no AS Row_No, n.column_name AS Column_Name, d.value AS Value
FROM data_cells d JOIN names n USING (source_file, sheet, pos)
WHERE d.value IS NOT NULL
