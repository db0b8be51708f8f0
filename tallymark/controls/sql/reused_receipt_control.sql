SELECT *, claimed_amount - gross_amount AS excess_amount
FROM (SELECT receipt_line_id, receipt_ref, market_code, gross_amount FROM receipt_line_references)
JOIN (
    SELECT receipt_line_id, count() FILTER (stage = 1) AS exact_uses, count() FILTER (stage = 2) AS fee_pair_uses,
        count() FILTER (stage = 3) AS variance_uses
    FROM (
        SELECT receipt_line_id, 1 AS stage FROM exact_matches
        UNION ALL SELECT receipt_line_id, 2 FROM cancellation_fee_pairs
        UNION ALL SELECT receipt_line_id, 3 FROM amount_variance_matches
    ) GROUP BY ALL HAVING count() >= 2
) USING (receipt_line_id)
JOIN (
    SELECT receipt_line_id, count() AS linked_line_count, sum(line_total) AS claimed_amount
    FROM (SELECT DISTINCT receipt_line_id, payment_batch_line_id, line_total FROM all_reconciliation_matches)
    GROUP BY ALL
) USING (receipt_line_id)
