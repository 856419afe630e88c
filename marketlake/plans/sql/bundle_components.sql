-- Component SKUs of each bundle by position, flagged when the shop's inventory list has that SKU.
WITH combo_head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows
  WHERE starts_with(source_file, 'Overwrite_Dim_Combo_') AND sheet = 'Sheet chuẩn ' AND row_no = 0
), combos AS (
  SELECT nullif(regexp_extract(r.source_file, '^Overwrite_Dim_Combo_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         r.cells[list_position(h.h, 'SKU combo')] AS sku_combo,
         [r.cells[list_position(h.h, 'SKU ' || i)] FOR i IN range(1, 7)] AS parts
  FROM sheet_rows r JOIN combo_head h USING (source_file, sheet)
  WHERE r.row_no > 0 AND len(r.cells) > 0
), parts AS (
  SELECT shop_id, sku_combo, CAST(unnest(range(1, 7)) AS INTEGER) AS position, unnest(parts) AS component FROM combos
), inv_head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows WHERE starts_with(source_file, 'Overwrite_Vietful_Inventory_') AND row_no = 0
), inventory AS (
  SELECT DISTINCT
         nullif(regexp_extract(r.source_file, '^Overwrite_Vietful_Inventory_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         r.cells[list_position(h.h, 'SKU')] AS sku
  FROM sheet_rows r JOIN inv_head h USING (source_file, sheet)
  WHERE r.row_no > 0 AND len(r.cells) > 0
)
SELECT p.shop_id AS Shop_ID, p.sku_combo AS SKU_Combo, p.position AS Position, p.component AS Component_SKU,
       EXISTS (SELECT 1 FROM inventory i WHERE i.shop_id = p.shop_id AND i.sku = p.component) AS In_Inventory
FROM parts p WHERE p.component IS NOT NULL
