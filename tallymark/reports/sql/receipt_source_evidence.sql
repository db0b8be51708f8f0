SELECT receipt_line_id, receipt_ref, transaction_date, transaction_time, market_code,
    ifnull(channel_label[channel_type], channel_type) AS channel_type, transaction_status, transaction_type,
    your_reference, gross_amount, terminal_id
FROM raw_receipts JOIN business_labels ON true
