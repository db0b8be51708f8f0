WITH candidate AS (
    SELECT pair.*, counters[match_priority] AS occurrence
    FROM exact_match_candidates pair
    JOIN (
        SELECT payment_batch_line_id, reservation_ref,
            [occurrence_invoice, occurrence_reservation, occurrence_acquirer, occurrence_reservation] AS counters
        FROM payment_batch_keys
    ) line USING (payment_batch_line_id)
    JOIN receipt_keys receipt USING (receipt_line_id)
    WHERE (match_priority IN (1, 3) OR line.reservation_ref = receipt.reservation_ref) AND occurrence
        = [occurrence_invoice, occurrence_reservation, occurrence_acquirer, occurrence_gateway][match_priority]
)
SELECT payment_batch_line_id, receipt_line_id, payment_batch_id, receipt_ref, market_code, line_total, match_rule,
    occurrence
FROM ((
    SELECT DISTINCT ON (payment_batch_line_id) * FROM candidate
    ORDER BY match_priority, abs(receipt_date - payment_batch_date), receipt_line_id
) INTERSECT (
    SELECT DISTINCT ON (receipt_line_id) * FROM candidate
    ORDER BY match_priority, abs(receipt_date - payment_batch_date), payment_batch_line_id
))
