SELECT receipt_line_id, receipt.receipt_ref, receipt.transaction_date, receipt.market_code, receipt.channel_type,
    payment_batch_id, count() AS linked_payment_batch_line_count, sum(line_total) AS linked_amount,
    listagg(DISTINCT match_status, ', ' ORDER BY match_status) AS linked_statuses
FROM parsed_receipt_lines receipt JOIN reconciled_payment_batch_lines USING (receipt_line_id) GROUP BY ALL
