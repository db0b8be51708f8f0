-- Every line and receipt row of one market that share a reference, with what the rules ask about them.
WITH sharing AS (
    SELECT line, receipt FROM payment_batch_keys line JOIN parsed_receipt_lines receipt USING (market_code, invoice_ref)
    UNION
    SELECT line, receipt FROM payment_batch_keys line JOIN parsed_receipt_lines receipt
        USING (market_code, reservation_ref)
    UNION
    SELECT line, receipt FROM payment_batch_keys line JOIN parsed_receipt_lines receipt
        USING (market_code, acquirer_reference)
)
SELECT line, receipt,
    struct_pack(
        payment_batch_line_id := line.payment_batch_line_id, payment_batch_id := line.payment_batch_id,
        payment_batch_date := line.transaction_date, market_code := line.market_code,
        payment_batch_channel := line.channel_type, primary_reference := line.primary_reference,
        line_total := line.line_total, receipt_line_id := receipt.receipt_line_id, receipt_ref := receipt.receipt_ref,
        receipt_date := receipt.transaction_date, receipt_channel := receipt.channel_type,
        transaction_status := receipt.transaction_status, receipt_exception_type := receipt.receipt_exception_type,
        reference_resolution_method := receipt.reference_resolution_method, receipt_amount := receipt.gross_amount
    ) AS pair,
    line.invoice_ref = receipt.invoice_ref AS same_invoice,
    line.reservation_ref = receipt.reservation_ref AS same_reservation,
    line.acquirer_reference = receipt.acquirer_reference AS same_acquirer,
    line.line_total = receipt.gross_amount AS same_amount,
    abs(line.transaction_date - receipt.transaction_date) <= channel.date_window_days AS in_window
FROM sharing LEFT JOIN channel_rules channel ON channel.channel_type = line.channel_type
