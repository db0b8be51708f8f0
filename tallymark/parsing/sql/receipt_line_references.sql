SELECT DISTINCT * EXCLUDE (export_date) REPLACE (
        upper(trim(market_code, ' ')) AS market_code, upper(trim(channel_type, ' ')) AS channel_type,
        trim(contract_type, ' ') AS contract_type, trim(card_brand, ' ') AS card_brand,
        trim(transaction_status, ' ') AS transaction_status, trim(transaction_type, ' ') AS transaction_type,
        trim(source_capture_method, ' ') AS source_capture_method, trim(your_reference, ' ') AS your_reference,
        trim(terminal_id, ' ') AS terminal_id,
        if(trim(acquirer_reference, ' ') != '', trim(acquirer_reference, ' '),
            regexp_extract_all(raw.your_reference, 'RA[: ]*([0-9]{6,20})', 1)[1]) AS acquirer_reference
    ),
    regexp_extract_all(raw.your_reference, '^([A-Z0-9]{8,20})', 1)[1] AS gateway_token,
    regexp_extract_all(raw.your_reference, 'RES[: ]*([0-9]+)', 1)[1] AS direct_reservation_ref,
    regexp_extract_all(raw.your_reference, 'INV[: ]*([0-9]{12})', 1)[1] AS invoice_ref,
    if(contains(upper(raw.transaction_type),
        'CHARGEBACK'), regexp_extract_all(raw.your_reference, '[0-9]{10}')[1], NULL)
        AS chargeback_target_ref
FROM raw_receipts raw
