SELECT * EXCLUDE (arrived, mapped), if(mapped IS NULL, NULL, greatest(arrived, mapped)) AS resolved_on,
    (resolved_on - arrived)::INTEGER AS wait_days
FROM (
    SELECT receipt_line_id, reservation_ref, line.receipt_ref, line.market_code, line.gateway_token, line.gross_amount,
        raw.export_date AS arrived, min(entry.export_date) AS mapped
    FROM parsed_receipt_lines line
    JOIN raw_receipts raw USING (receipt_line_id)
    LEFT JOIN usable_gateway_entries entry ON entry.gateway_token = line.gateway_token
        AND entry.market_code = line.market_code AND merchant_reference = reservation_ref
    WHERE line.channel_type = 'E_COMMERCE' AND line.gateway_token IS NOT NULL GROUP BY ALL
)
