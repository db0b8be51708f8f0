SELECT *, CASE
        WHEN original_reference IS NULL THEN 'NO_REFERENCE'
        WHEN original_line_count = 0 THEN 'NOT_FOUND'
        WHEN allocated_line_count = 0 THEN 'NOT_ALLOCATED'
        ELSE 'ALLOCATED'
    END AS finding
FROM (
    SELECT receipt_line_id, receipt_ref, transaction_date, market_code, gross_amount, original_reference,
        count(match_status) AS original_line_count, count() FILTER (match_status = 'MATCH') AS allocated_line_count,
        ifnull(sum(line_total) FILTER (match_status = 'MATCH'), 0) AS allocated_amount
    FROM (
        SELECT DISTINCT receipt_line_id, receipt_ref, transaction_date, market_code, gross_amount,
            coalesce(invoice_ref, chargeback_target_ref) AS original_reference, invoice_ref IS NOT NULL AS by_invoice
        FROM parsed_receipt_lines WHERE receipt_exception_type = 'CHARGEBACK'
    )
    LEFT JOIN (
        SELECT market_code, match_status, line_total, unnest([invoice_ref, reservation_ref]) AS original_reference,
            unnest([true, false]) AS by_invoice
        FROM line_outcomes WHERE line_total > 0
    ) USING (market_code, original_reference, by_invoice)
    GROUP BY ALL
)
