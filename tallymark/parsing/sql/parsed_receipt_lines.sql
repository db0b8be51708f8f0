SELECT DISTINCT line.*,
    if(channel_type = 'E_COMMERCE', merchant_reference, coalesce(direct_reservation_ref, chargeback_target_ref))
        AS reservation_ref,
    coalesce(
        if(contains(upper(transaction_type), 'CHARGEBACK'), 'CHARGEBACK', NULL),
        if(regexp_matches(upper(transaction_type), '(?s)REFUND.*FEE'), 'REFUND_WITH_CANCELLATION_FEE', NULL),
        if(transaction_status = 'Rejected', 'REJECTED_CARD_TRANSACTION', NULL),
        if(regexp_matches(upper(your_reference), '(?s)CANCELLATION.FEE'),
            if(contains(upper(transaction_type), 'REFUND') OR gross_amount < 0,
                'REFUND_WITH_CANCELLATION_FEE', 'CANCELLATION_FEE'),
            'STANDARD_PAYMENT')
    ) AS receipt_exception_type,
    coalesce(
        if(merchant_reference IS NULL, NULL, 'GATEWAY_MAPPING'),
        if(acquirer_reference IS NULL, NULL, 'ACQUIRER_REFERENCE'),
        if(direct_reservation_ref IS NULL, NULL, 'DIRECT_RESERVATION'),
        if(invoice_ref IS NULL, NULL, 'DIRECT_INVOICE'),
        if(chargeback_target_ref IS NULL, 'UNRESOLVED', 'CHARGEBACK_REFERENCE')
    ) AS reference_resolution_method
FROM receipt_line_references line
LEFT JOIN usable_gateway_entries entry
    ON channel_type = 'E_COMMERCE' AND entry.gateway_token = line.gateway_token AND entry.market_code = line.market_code
