-- Order SKUs of each shop and channel that the shop's product dimension lacks.
WITH head AS (
  SELECT source_file, sheet, cells AS header FROM sheet_rows WHERE starts_with(source_file, 'Dim_Product_') AND row_no = 0
), dim AS (
  SELECT DISTINCT regexp_extract(r.source_file, '^Dim_Product_([^_.]+)', 1) AS shop_id,
         r.cells[list_position(h.header, 'SKU')] AS sku
  FROM sheet_rows r JOIN head h USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Dim_Product_') AND r.row_no > 0 AND len(r.cells) > 0
), lines AS (
  SELECT shop_id, 'Shopee' AS channel, sku FROM (SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines)
  UNION ALL
  SELECT shop_id, 'TikTok', seller_sku FROM (SELECT DISTINCT ON (source_file, row_no) * FROM tiktok_order_lines)
  UNION ALL
  SELECT shop_id, storefront, seller_sku FROM unit_orders
)
SELECT shop_id AS Shop_ID, channel AS Channel, sku AS SKU, CAST(count(*) AS BIGINT) AS Lines
FROM lines l
WHERE sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.shop_id = l.shop_id AND d.sku = l.sku)
GROUP BY ALL
