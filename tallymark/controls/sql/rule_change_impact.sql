SELECT in_force.market_code, in_force.match_status AS status_before, proposed.match_status AS status_after,
    count() AS line_count, ifnull(sum(in_force.line_total), 0) AS line_amount,
    min(payment_batch_line_id) AS example_line_id
FROM line_outcomes in_force
JOIN (
    WITH market_rules AS (FROM main.market_rules WHERE market_code != 'FR' UNION ALL VALUES ('FR', 40.00)),
    channel_rules AS (
        FROM main.channel_rules WHERE channel_type NOT IN ('E_COMMERCE', 'CARD_PRESENT')
        UNION ALL VALUES ('E_COMMERCE', 5), ('CARD_PRESENT', 1)
    )
    FROM {{line_outcomes}}
) proposed USING (payment_batch_line_id)
GROUP BY ALL
