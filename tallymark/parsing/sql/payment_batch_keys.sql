SELECT *,
    coalesce(invoice_ref, reservation_ref, acquirer_reference) AS primary_reference,
    invoice_ref || '|' || line_total AS key_invoice,
    reservation_ref || '|' || line_total AS key_reservation,
    acquirer_reference || '|' || line_total AS key_acquirer,
    rank() OVER (PARTITION BY market_code, invoice_ref, line_total ORDER BY transaction_date, payment_batch_line_id)
        AS occurrence_invoice,
    rank() OVER (PARTITION BY market_code, reservation_ref, line_total ORDER BY transaction_date, payment_batch_line_id)
        AS occurrence_reservation,
    rank() OVER (PARTITION BY market_code, acquirer_reference, line_total
        ORDER BY transaction_date, payment_batch_line_id)
        AS occurrence_acquirer
FROM parsed_payment_batch_lines
