-- SKUs of a shop carrying at least two distinct trimmed names across the product list and the orders.
WITH head AS (
  SELECT source_file, sheet, cells AS header FROM sheet_rows WHERE starts_with(source_file, 'Dim_Product_') AND row_no = 0
), names AS (
  SELECT regexp_extract(r.source_file, '^Dim_Product_([^_.]+)', 1) AS shop_id,
         r.cells[list_position(h.header, 'SKU')] AS sku, r.cells[list_position(h.header, 'Product Name')] AS name,
         'Dim_Product' AS source
  FROM sheet_rows r JOIN head h USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Dim_Product_') AND r.row_no > 0 AND len(r.cells) > 0
  UNION ALL SELECT shop_id, sku, product_name, 'Shopee' FROM shop_order_lines
  UNION ALL SELECT shop_id, seller_sku, product_name, 'TikTok' FROM tiktok_order_lines
  UNION ALL SELECT shop_id, seller_sku, item_name, 'Lazada' FROM unit_orders
), trimmed AS (
  SELECT shop_id, sku, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, source FROM names
  WHERE sku IS NOT NULL AND name IS NOT NULL
)
SELECT shop_id AS Shop_ID, sku AS SKU, CAST(count(DISTINCT name) AS BIGINT) AS Names,
       CAST(count(DISTINCT source) AS BIGINT) AS Sources
FROM trimmed GROUP BY ALL HAVING count(DISTINCT name) >= 2
