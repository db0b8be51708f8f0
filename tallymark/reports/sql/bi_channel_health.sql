SELECT *, floor(10000 * matched_line_count / payment_batch_line_count + 0.5) / 100 AS match_rate_pct
FROM (
    SELECT channel_type, count() AS payment_batch_line_count, sum(line_total) AS payment_batch_amount,
        countif(match_status = 'MATCH')::BIGINT AS matched_line_count,
        countif(match_status = 'CHECK')::BIGINT AS check_line_count,
        countif(match_status = 'REJECTED')::BIGINT AS rejected_line_count
    FROM bi_payment_batch_enriched GROUP BY ALL
)
