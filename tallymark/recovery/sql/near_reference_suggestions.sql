SELECT DISTINCT * EXCLUDE (places) RENAME (meant AS suggested_reference, typed AS line_reference)
FROM (
    SELECT *, [i FOR i IN range(1, length(typed) + 1) IF typed[i] != meant[i]] AS places
    FROM (
        SELECT line.payment_batch_line_id, receipt.receipt_line_id,
            unnest(['INVOICE', 'RESERVATION']) AS reference_kind,
            unnest([receipt.invoice_ref, receipt.reservation_ref]) AS meant,
            unnest([line.invoice_ref, line.reservation_ref]) AS typed, line.market_code, line.line_total
        FROM open_payment_pairs
    )
    WHERE length(typed) = length(meant)
)
WHERE len(places) = 1 OR (
    places = [places[1], places[1] + 1] AND typed[places[1]] = meant[places[2]] AND typed[places[2]] = meant[places[1]]
)
