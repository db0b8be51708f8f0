SELECT * REPLACE (upper(trim(market_code, ' ')) AS market_code)
FROM raw_gateway_reference_mapping
WHERE gateway_token IS NOT NULL AND market_code IS NOT NULL AND merchant_reference IS NOT NULL
