-- Fulfilment outbound lines, units and payment per shop, month and sales channel code.
WITH head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows WHERE starts_with(source_file, 'Outbound_Vietful_') AND row_no = 0
), recs AS (
  SELECT r.source_file, r.row_no, r.cells, h FROM sheet_rows r JOIN head USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Outbound_Vietful_') AND r.row_no > 0 AND len(r.cells) > 0
), lines AS (
  SELECT regexp_extract(source_file, '^Outbound_Vietful_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_)?([^_.]+)', 1) AS shop_id,
         CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS period,
         coalesce(cells[list_position(h, 'SalesChannelCode')], 'INSTORE') AS channel_code,
         CASE WHEN TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)) = floor(TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)))
              THEN CAST(TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)) AS BIGINT) END AS qty,
         TRY_CAST(cells[list_position(h, 'Payment Amount')] AS DOUBLE) AS payment
  FROM recs
)
SELECT shop_id AS Shop_ID, period AS _period, channel_code AS Sales_Channel_Code, CAST(count(*) AS BIGINT) AS Lines,
       CAST(sum(qty) AS BIGINT) AS Units, CAST(sum(CAST(payment AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS Payment
FROM lines GROUP BY ALL
