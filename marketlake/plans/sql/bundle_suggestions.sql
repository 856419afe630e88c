-- Sets of 2 to 6 SKUs that at least five non-cancelled Shopee orders contain and no bundle of the shop holds.
WITH RECURSIVE order_skus AS (
  SELECT DISTINCT shop_id, order_id, sku FROM shop_order_lines
  WHERE sku IS NOT NULL AND coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
), sets AS (
  SELECT shop_id, order_id, [sku] AS skus FROM order_skus
  UNION ALL
  SELECT s.shop_id, s.order_id, list_append(s.skus, o.sku)
  FROM sets s JOIN order_skus o ON o.shop_id = s.shop_id AND o.order_id = s.order_id AND o.sku > s.skus[-1]
  WHERE len(s.skus) < 6
), head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows
  WHERE starts_with(source_file, 'Overwrite_Dim_Combo_') AND sheet = 'Sheet chuẩn ' AND row_no = 0
), bundles AS (
  SELECT nullif(regexp_extract(r.source_file, '^Overwrite_Dim_Combo_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         [r.cells[list_position(h.h, 'SKU ' || i)] FOR i IN range(1, 7)] AS parts
  FROM sheet_rows r JOIN head h USING (source_file, sheet)
  WHERE r.row_no > 0 AND len(r.cells) > 0
), often AS (
  SELECT shop_id, skus, count(*) AS orders FROM sets WHERE len(skus) >= 2 GROUP BY ALL HAVING count(*) >= 5
)
SELECT shop_id AS Shop_ID, skus AS SKUs, orders AS Orders FROM often o
WHERE NOT EXISTS (SELECT 1 FROM bundles b WHERE b.shop_id = o.shop_id AND list_has_all(b.parts, o.skus))
