-- Returns, units and exact refunds per channel, reason and request month.
WITH r AS (
  SELECT channel, return_reason, return_quantity, refund_amount,
         CASE WHEN channel = 'Shopee' THEN try_strptime(requested_time, '%Y-%m-%d %H:%M')
              WHEN channel = 'TikTok' THEN try_strptime(trim(replace(requested_time, chr(9), '')), '%d/%m/%Y %H:%M:%S')
              WHEN channel IN ('Lazada', 'Lazada Mall') THEN try_strptime(trim(requested_time), '%d %b %Y %H:%M') END AS ts
  FROM return_requests
)
SELECT channel AS Channel, return_reason AS Return_Reason, CAST(date_trunc('month', ts) AS DATE) AS Month,
       CAST(count(*) AS BIGINT) AS Returns,
       CAST(sum(CASE WHEN TRY_CAST(return_quantity AS DECIMAL(38, 9)) = floor(TRY_CAST(return_quantity AS DECIMAL(38, 9)))
                     THEN CAST(TRY_CAST(return_quantity AS DECIMAL(38, 9)) AS BIGINT) END) AS BIGINT) AS Units,
       CAST(coalesce(sum(CASE WHEN trim(refund_amount) <> '-'
                              THEN TRY_CAST(regexp_replace(refund_amount, 'S\$|SGD|,|\s', '', 'g') AS DECIMAL(18, 2)) END), 0)
            AS DECIMAL(18, 2)) AS Refund_Total
FROM r GROUP BY ALL
