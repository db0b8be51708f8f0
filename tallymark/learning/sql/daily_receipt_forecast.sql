WITH counted AS (
    SELECT market_code, channel_type, transaction_date - DATE '2026-03-01' AS t, count() AS lines,
        sum(gross_amount) AS amount
    FROM receipt_line_references
    WHERE transaction_status = 'Accepted' AND market_code IS NOT NULL AND channel_type IS NOT NULL
        AND t BETWEEN 0 AND 119
    GROUP BY ALL
),
series AS (
    SELECT market_code, channel_type, t, t % 7 AS weekday, ifnull(lines, 0) AS lines,
        ifnull(amount, 0)::DOUBLE AS amount, t - avg(t) OVER (PARTITION BY t % 7) AS centred
    FROM (SELECT DISTINCT market_code, channel_type, unnest(range(120)) AS t FROM counted)
    LEFT JOIN counted USING (market_code, channel_type, t)
)
SELECT market_code, channel_type, DATE '2026-03-01' + t::INTEGER AS forecast_date, history_lines,
    mean_lines + lines_slope * (t - mean_t) AS expected_lines,
    mean_amount + amount_slope * (t - mean_t) AS expected_amount
FROM (
    SELECT market_code, channel_type, sum(lines)::BIGINT AS history_lines, regr_slope(lines, centred) AS lines_slope,
        regr_slope(amount, centred) AS amount_slope
    FROM series GROUP BY ALL
)
JOIN (
    SELECT market_code, channel_type, weekday, avg(t) AS mean_t, avg(lines) AS mean_lines, avg(amount) AS mean_amount
    FROM series GROUP BY ALL
) USING (market_code, channel_type)
JOIN range(120, 134) ahead (t) ON t % 7 = weekday
