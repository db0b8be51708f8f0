WITH unsettled AS (FROM line_outcomes WHERE match_rule IS NULL),
valid AS (
    SELECT DISTINCT adjustment_id, payment_batch_line_id, upper(trim(adjustment_type, ' ')) AS kind, amount,
        effective_date, line_total
    FROM operational_adjustments JOIN unsettled USING (payment_batch_line_id)
    WHERE trim(approved_by, ' ') <> '' AND amount <> 0 AND effective_date <= DATE '2026-06-30'
        AND line_total IS NOT NULL AND kind IN ('CORRECTION', 'WRITE_OFF', 'REVERSAL')),
valued AS (
    SELECT *, line_total + sum(if(kind = 'CORRECTION', amount, 0)) OVER (PARTITION BY payment_batch_line_id) AS worth
    FROM valid),
applied AS (
    FROM valued WHERE kind = 'CORRECTION' OR sign(amount) <> sign(worth)
    QUALIFY kind = 'CORRECTION' OR abs(worth) >= abs(sum(if(kind = 'CORRECTION', 0, amount))
        OVER (PARTITION BY payment_batch_line_id ORDER BY effective_date, adjustment_id))),
changes AS (SELECT payment_batch_line_id, count(*) AS adjustments, sum(amount) AS change FROM applied GROUP BY ALL)
SELECT payment_batch_line_id, payment_batch_id, market_code, match_status, line_total,
    ifnull(adjustments, 0) AS adjustment_count, ifnull(change, 0) AS adjusted_amount,
    line_total + adjusted_amount AS open_balance,
    CASE WHEN adjustments IS NULL THEN 'OPEN' WHEN open_balance = 0 THEN 'CLOSED' ELSE 'PARTLY_ADJUSTED' END
        AS balance_status
FROM unsettled LEFT JOIN changes USING (payment_batch_line_id)
