WITH split_up AS (
    SELECT *, regexp_full_match(line_text, '([^",]*|"([^"]|"")*")(,([^",]*|"([^"]|"")*")){15}') AS well_formed, [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS f
    FROM receipt_file_lines WHERE line_number != 1
),
judged AS (
    SELECT *, CASE
        WHEN well_formed IS NOT TRUE THEN 'MALFORMED'
        WHEN f[1] IS NULL THEN 'MISSING_ID'
        WHEN f[3] IS DISTINCT FROM try_cast(f[3] AS DATE)::VARCHAR OR length(f[3]) != 10 THEN 'BAD_DATE'
        WHEN NOT regexp_full_match(f[4], '[0-2][0-9]:[0-5][0-9]:[0-5][0-9]') OR f[4] >= '24' THEN 'BAD_TIME'
        WHEN false IN [regexp_full_match(amount, '-?[0-9]{1,16}(\.[0-9]{1,2})?') FOR amount IN f[14:15]]
            THEN 'BAD_AMOUNT'
        ELSE 'LOADED'
    END AS load_status
    FROM split_up
)
SELECT record_id, file_name, line_number, load_status, v[1] AS receipt_line_id, v[2] AS receipt_ref,
    v[3]::DATE AS transaction_date, v[4] AS transaction_time, v[5] AS market_code, v[6] AS channel_type,
    v[7] AS contract_type, v[8] AS card_brand, v[9] AS transaction_status, v[10] AS transaction_type,
    v[11] AS source_capture_method, v[12] AS your_reference, v[13] AS acquirer_reference,
    v[14]::DECIMAL(18, 2) AS gross_amount, v[15]::DECIMAL(18, 2) AS net_amount, v[16] AS terminal_id
FROM (SELECT *, if(load_status = 'LOADED', f, []) AS v FROM judged)
