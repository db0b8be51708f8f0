SELECT *, ifnull(100 * matched_line_count / nullif(line_count, 0), 0) AS line_match_rate_pct
FROM (
    SELECT scope,
        (SELECT count(DISTINCT payment_batch_id) FROM reconciliation_by_payment_batch
            WHERE channel IS NULL OR channel_type = channel) AS payment_batches,
        (SELECT count(DISTINCT receipt_ref) FROM reconciliation_by_receipt
            WHERE channel IS NULL OR channel_type = channel) AS receipts,
        count(match_status) AS line_count, count() FILTER (match_status = 'MATCH') AS matched_line_count,
        ifnull(sum(line_total) FILTER (match_status = 'MATCH'), 0) AS matched_amount,
        count(match_status) FILTER (match_rule IS NULL) AS review_line_count,
        ifnull(sum(line_total) FILTER (match_rule IS NULL), 0) AS review_amount
    FROM (VALUES ('All', NULL), ('E-commerce', 'E_COMMERCE'), ('Card Present', 'CARD_PRESENT')) scopes (scope, channel)
    LEFT JOIN reconciled_payment_batch_lines line ON channel IS NULL OR line.channel_type = channel
    GROUP BY scope, channel
)
