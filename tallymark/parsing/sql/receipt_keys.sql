SELECT * EXCLUDE (arrival),
    coalesce(invoice_ref, reservation_ref, acquirer_reference, chargeback_target_ref) AS primary_reference,
    invoice_ref || '|' || gross_amount AS key_invoice,
    reservation_ref || '|' || gross_amount AS key_reservation,
    acquirer_reference || '|' || gross_amount AS key_acquirer,
    rank() OVER (PARTITION BY market_code, invoice_ref, gross_amount ORDER BY arrival) AS occurrence_invoice,
    rank() OVER (PARTITION BY market_code, reservation_ref, gross_amount ORDER BY arrival) AS occurrence_reservation,
    rank() OVER (PARTITION BY market_code, acquirer_reference, gross_amount ORDER BY arrival) AS occurrence_acquirer,
    occurrence_reservation AS occurrence_gateway
FROM (
    SELECT *, rank() OVER (ORDER BY transaction_date, transaction_time, receipt_line_id, reservation_ref) AS arrival
    FROM parsed_receipt_lines
)
