SELECT DISTINCT pair.*,
    ['INVOICE', 'RESERVATION', 'ACQUIRER_REFERENCE', 'GATEWAY_TOKEN_RESOLUTION'][match_priority] AS match_rule,
    match_priority
FROM (
    SELECT pair, unnest([1, 2, 3, 4]) AS match_priority, unnest([
        same_invoice,
        same_reservation AND 'E_COMMERCE' NOT IN (line.channel_type, receipt.channel_type),
        same_acquirer,
        same_reservation AND line.channel_type = 'E_COMMERCE' AND receipt.channel_type = 'E_COMMERCE'
    ]) AS holds
    FROM related_pairs WHERE same_amount AND in_window
)
WHERE holds
