-- One product name per shop and SKU from the product-list workbooks, first in file then row order.
WITH head AS (
  SELECT source_file, sheet, cells AS header FROM sheet_rows
  WHERE starts_with(source_file, 'Dim_Product_') AND row_no = 0
), recs AS (
  SELECT r.source_file, r.row_no,
         regexp_extract(r.source_file, '^Dim_Product_([^_.]+)', 1) AS shop_id,
         r.cells[list_position(h.header, 'SKU')] AS sku,
         r.cells[list_position(h.header, 'Product Name')] AS name
  FROM sheet_rows r JOIN head h USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Dim_Product_') AND r.row_no > 0 AND len(r.cells) > 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, sku ORDER BY source_file, row_no) AS k FROM recs
)
SELECT name AS Product_Name, sku AS SKU, shop_id AS Shop_ID FROM ranked WHERE k = 1
