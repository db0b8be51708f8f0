WITH timed AS (SELECT *, ifnull(transaction_time, '00:00:00') AS clock FROM parsed_receipt_lines),
success AS (
    SELECT * FROM timed
    WHERE transaction_status = 'Accepted' AND gross_amount > 0 AND receipt_exception_type != 'CHARGEBACK'
),
rejection AS (SELECT * FROM timed WHERE transaction_status = 'Rejected'),
followed AS (
    SELECT rejection.receipt_line_id
    FROM (
        SELECT rejection, success FROM rejection JOIN success USING (market_code, invoice_ref)
        UNION ALL
        SELECT rejection, success FROM rejection JOIN success USING (market_code, reservation_ref)
    )
    WHERE success.transaction_date > rejection.transaction_date
        OR (success.transaction_date = rejection.transaction_date AND success.clock > rejection.clock)
)
SELECT receipt_line_id, receipt_ref, transaction_date, transaction_time, market_code, channel_type, gross_amount,
    count(coalesce(invoice_ref, reservation_ref)) > 0 AS has_reference
FROM rejection ANTI JOIN followed USING (receipt_line_id) GROUP BY ALL
