SELECT receipt_line_id, receipt_ref, transaction_date, market_code, channel_type, transaction_status,
    receipt_exception_type, source_capture_method, gross_amount, net_amount, your_reference, reservation_ref,
    invoice_ref
FROM parsed_receipt_lines WHERE receipt_exception_type = 'CHARGEBACK' OR transaction_status = 'Rejected'
