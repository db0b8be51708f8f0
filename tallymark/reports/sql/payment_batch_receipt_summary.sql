SELECT payment_batch_id, market_code, channel_type, min(transaction_date) AS transaction_date, payment_batch_total,
    reconciliation_target, count() AS line_count, sum(line_total) AS linked_amount,
    listagg(DISTINCT match_status, ', ' ORDER BY match_status) AS line_statuses
FROM reconciled_payment_batch_lines GROUP BY ALL
