-- Fulfilment outbound lines per shop and month with renamed columns, truncated creation date and default channel.
WITH head AS (
  SELECT source_file, sheet, cells AS h FROM sheet_rows WHERE starts_with(source_file, 'Outbound_Vietful_') AND row_no = 0
), recs AS (
  SELECT r.source_file, r.row_no, r.cells, h FROM sheet_rows r JOIN head USING (source_file, sheet)
  WHERE starts_with(r.source_file, 'Outbound_Vietful_') AND r.row_no > 0 AND len(r.cells) > 0
)
SELECT CAST(coalesce(try_strptime(trim(cells[list_position(h, 'CreatedDate')]), '%Y-%m-%d %H:%M:%S'),
                     try_strptime(trim(cells[list_position(h, 'CreatedDate')]), '%d/%m/%Y %H:%M')) AS DATE) AS Created_Date,
       cells[list_position(h, 'ORCode')] AS OR_Code, cells[list_position(h, 'PartnerOrCode')] AS Partner_OR_Code,
       coalesce(cells[list_position(h, 'SalesChannelCode')], 'INSTORE') AS Sales_Channel_Code,
       cells[list_position(h, 'ORStatus')] AS OR_Status, cells[list_position(h, 'SKU')] AS SKU,
       cells[list_position(h, 'PartnerSKU')] AS Partner_SKU,
       CASE WHEN TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)) = floor(TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)))
            THEN CAST(TRY_CAST(cells[list_position(h, 'OrderQty')] AS DECIMAL(38, 9)) AS BIGINT) END AS Order_Quantity,
       cells[list_position(h, 'ProductName')] AS Product_Name, cells[list_position(h, 'Category')] AS Category,
       TRY_CAST(cells[list_position(h, 'Discount Amount')] AS DOUBLE) AS Discount_Amount,
       TRY_CAST(cells[list_position(h, 'Payment Amount')] AS DOUBLE) AS Payment_Amount,
       cells[list_position(h, 'PackageNo')] AS Pakage_No, cells[list_position(h, 'BillOfLading')] AS Bill_Of_Lading,
       regexp_extract(source_file, '^Outbound_Vietful_(?:(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4}_)?([^_.]+)', 1) AS Shop_ID,
       CAST(strptime('01' || regexp_extract(source_file, '_((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[0-9]{4})([_.]|$)', 1), '%d%b%Y') AS DATE) AS _period,
       source_file AS _file, row_no AS _row
FROM recs
