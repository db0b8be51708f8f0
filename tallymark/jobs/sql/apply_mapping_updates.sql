WITH feed AS (SELECT DISTINCT gateway_token, market_code, merchant_reference FROM usable_gateway_entries),
winner AS (
    SELECT DISTINCT ON (gateway_token, market_code) gateway_token, market_code, merchant_reference, update_id
    FROM (SELECT * REPLACE (upper(trim(market_code, ' ')) AS market_code) FROM mapping_updates)
    WHERE approval_date IS NOT NULL AND trim(COLUMNS(* EXCLUDE (update_id, approval_date)), ' ') != ''
    ORDER BY approval_date DESC, update_id DESC
)
SELECT *, NULL::BIGINT AS update_id, 'FEED' AS origin FROM feed ANTI JOIN winner USING (gateway_token, market_code)
UNION ALL SELECT *, 'REPLACED' FROM winner SEMI JOIN feed USING (gateway_token, market_code)
UNION ALL SELECT *, 'ADDED' FROM winner ANTI JOIN feed USING (gateway_token, market_code)
