-- Sold Shopee order lines with their shares of the order's fees and voucher, split to the cent by largest remainder.
WITH lines AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM shop_order_lines
), cents AS (
  SELECT shop_id, order_id, sku, source_file, row_no, CAST(coalesce(TRY_CAST(regexp_replace(product_subtotal, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT) AS subtotal,
         max(CAST(coalesce(TRY_CAST(regexp_replace(commission_fee, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT)) OVER o + max(CAST(coalesce(TRY_CAST(regexp_replace(service_fee, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT)) OVER o + max(CAST(coalesce(TRY_CAST(regexp_replace(transaction_fee, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT)) OVER o AS fees,
         max(CAST(coalesce(TRY_CAST(regexp_replace(seller_voucher, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)), 0) * 100 AS HUGEINT)) OVER o AS voucher
  FROM lines WHERE coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'canceled'), true)
  WINDOW o AS (PARTITION BY shop_id, order_id)
), weighed AS (
  SELECT *, CASE WHEN max(subtotal) OVER o > 0 THEN greatest(subtotal, 0) ELSE 1 END AS w FROM cents
  WINDOW o AS (PARTITION BY shop_id, order_id)
), shares AS (
  SELECT *, CAST(sum(w) OVER (PARTITION BY shop_id, order_id) AS HUGEINT) AS t FROM weighed
), rests AS (
  SELECT *, ((fees * w) % t + t) % t AS fr, ((voucher * w) % t + t) % t AS vr FROM shares
), downs AS (
  SELECT *, (fees * w - fr) // t AS fd, (voucher * w - vr) // t AS vd FROM rests
), split AS (
  SELECT *,
    fd + CASE WHEN row_number() OVER (PARTITION BY shop_id, order_id ORDER BY fr DESC, source_file, row_no)
              <= fees - sum(fd) OVER (PARTITION BY shop_id, order_id) THEN 1 ELSE 0 END AS f,
    vd + CASE WHEN row_number() OVER (PARTITION BY shop_id, order_id ORDER BY vr DESC, source_file, row_no)
              <= voucher - sum(vd) OVER (PARTITION BY shop_id, order_id) THEN 1 ELSE 0 END AS v
  FROM downs
)
SELECT shop_id AS Shop_ID, order_id AS Order_ID, sku AS SKU, CAST(subtotal / 100 AS DECIMAL(18, 2)) AS Subtotal,
       CAST(f / 100 AS DECIMAL(18, 2)) AS Fees, CAST(v / 100 AS DECIMAL(18, 2)) AS Voucher,
       CAST((subtotal - f - v) / 100 AS DECIMAL(18, 2)) AS Proceeds, source_file AS _file, row_no AS _row
FROM split
