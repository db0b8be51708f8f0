WITH delivered AS (
    SELECT 'raw_payment_batches' AS source, upper(trim(channel_type, ' ')) AS channel_type, export_date,
        payment_batch_line_id AS id
    FROM raw_payment_batches
    UNION ALL
    SELECT 'raw_receipts', upper(trim(channel_type, ' ')), export_date, receipt_line_id FROM raw_receipts
),
calendar AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS export_date
    FROM delivered
),
files AS (
    SELECT source, channel_type, export_date, count(id) AS row_count, count(DISTINCT id) AS line_count
    FROM (SELECT *, unnest(['raw_payment_batches', 'raw_receipts']) AS source FROM calendar, channel_rules)
    LEFT JOIN delivered USING (source, channel_type, export_date) GROUP BY ALL
)
SELECT *, CASE
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count >= 2 * line_count THEN 'DUPLICATED'
        WHEN 28 * line_count < prior_week_lines THEN 'SMALL'
        ELSE 'OK'
    END AS control_status
FROM (
    SELECT *, ifnull(sum(line_count) OVER (
        PARTITION BY source, channel_type ORDER BY export_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ), 0)::BIGINT AS prior_week_lines
    FROM files
)
