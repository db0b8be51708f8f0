SELECT *, if(coalesce(reservation_ref, invoice_ref, acquirer_reference) IS NULL, 'UNRESOLVED', 'PARSED')
    AS reference_parse_status
FROM (
    SELECT DISTINCT * EXCLUDE (export_date) REPLACE (
            upper(trim(market_code, ' ')) AS market_code, upper(trim(channel_type, ' ')) AS channel_type,
            trim(customer_name, ' ') AS customer_name, trim(customer_number, ' ') AS customer_number,
            trim(item_description, ' ') AS item_description
        ),
        regexp_extract_all(item_description, 'RES[: ]*([0-9]{10})', 1)[1] AS reservation_ref,
        regexp_extract_all(item_description, 'INV[: ]*([0-9]{12})', 1)[1] AS invoice_ref,
        regexp_extract_all(item_description, 'RA[: ]*([0-9]{6,20})', 1)[1] AS acquirer_reference
    FROM raw_payment_batches
)
