-- Units needed of each SKU per shop and month, sold bundles taken apart into their components.
WITH shopee AS (
  SELECT DISTINCT ON (source_file, row_no)
         'Shopee' AS channel, shop_id, sku, order_status AS status,
         try_strptime(order_creation_date, '%Y-%m-%d %H:%M') AS ts,
         quantity AS q, product_subtotal AS amount
  FROM shop_order_lines
), tiktok AS (
  SELECT DISTINCT ON (source_file, row_no)
         'TikTok' AS channel, shop_id, seller_sku AS sku, order_status AS status,
         try_strptime(trim(replace(created_time, chr(9), '')), '%d/%m/%Y %H:%M:%S') AS ts,
         quantity AS q, sku_subtotal_after_discount AS amount
  FROM tiktok_order_lines
), lazada AS (
  SELECT storefront AS channel, shop_id, seller_sku AS sku, status,
         try_strptime(trim(create_time), '%d %b %Y %H:%M') AS ts, '1' AS q, paid_price AS amount
  FROM unit_orders
), lines AS (
  SELECT channel, shop_id, sku, status, ts,
         CASE WHEN TRY_CAST(q AS DECIMAL(38, 9)) = floor(TRY_CAST(q AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(q AS DECIMAL(38, 9)) AS BIGINT) END AS units,
         TRY_CAST(regexp_replace(amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) AS sales
  FROM (SELECT * FROM shopee UNION ALL SELECT * FROM tiktok UNION ALL SELECT * FROM lazada)
), combo_head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows
  WHERE starts_with(source_file, 'Overwrite_Dim_Combo_') AND sheet = 'Sheet chuẩn ' AND row_no = 0
), combos AS (
  SELECT nullif(regexp_extract(r.source_file, '^Overwrite_Dim_Combo_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_|[0-9]{4}-[0-9]{2}-[0-9]{2}_)?([^_.]+)', 1), '') AS shop_id,
         r.source_file, r.row_no, r.cells[list_position(h.h, 'SKU combo')] AS sku_combo,
         [r.cells[list_position(h.h, 'SKU ' || i)] FOR i IN range(1, 7)] AS parts
  FROM sheet_rows r JOIN combo_head h USING (source_file, sheet)
  WHERE r.row_no > 0 AND len(r.cells) > 0
), bundles AS (
  SELECT DISTINCT ON (shop_id, sku_combo) shop_id, sku_combo, list_filter(parts, lambda p: p IS NOT NULL) AS parts
  FROM combos WHERE sku_combo IS NOT NULL ORDER BY shop_id, sku_combo, source_file, row_no
), sold AS (
  SELECT shop_id, CAST(date_trunc('month', ts) AS DATE) AS month, sku, units FROM lines
  WHERE sku IS NOT NULL AND coalesce(lower(trim(status)) NOT IN ('cancelled', 'canceled'), true) AND ts IS NOT NULL AND sales IS NOT NULL
), needed AS (
  SELECT s.shop_id, s.month, s.units, b.parts IS NOT NULL AS bundled, unnest(coalesce(b.parts, [s.sku])) AS sku
  FROM sold s LEFT JOIN bundles b ON b.shop_id = s.shop_id AND b.sku_combo = s.sku
)
SELECT shop_id AS Shop_ID, month AS Month, sku AS SKU,
       CAST(coalesce(sum(units) FILTER (NOT bundled), 0) AS BIGINT) AS Units_Single,
       CAST(coalesce(sum(units) FILTER (bundled), 0) AS BIGINT) AS Units_In_Bundles,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS Units
FROM needed GROUP BY ALL
