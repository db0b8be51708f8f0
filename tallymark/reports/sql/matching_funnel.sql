SELECT market_code, channel_type, count() AS line_count,
    count() FILTER (priority = 1) AS invoice_lines, count() FILTER (priority = 2) AS reservation_lines,
    count() FILTER (priority = 3) AS acquirer_lines, count() FILTER (priority = 4) AS gateway_lines,
    count() - count() FILTER (priority <= 4) AS unmatched_after_exact,
    count() - count() FILTER (priority <= 10) AS unmatched_after_fee,
    count() - count(priority) AS unmatched_after_variance,
    ifnull(sum(line_total) FILTER (priority IS NULL), 0) AS open_amount
FROM parsed_payment_batch_lines
LEFT JOIN (SELECT DISTINCT payment_batch_line_id, match_priority AS priority FROM all_reconciliation_matches)
    USING (payment_batch_line_id)
GROUP BY ALL
