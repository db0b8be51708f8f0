SELECT receipt_ref, transaction_date, market_code, channel_type, transaction_status,
    ifnull(status_label[receipt_exception_type], receipt_exception_type) AS receipt_exception_type,
    gross_amount, net_amount, your_reference
FROM receipt_exception_classification JOIN business_labels ON true
