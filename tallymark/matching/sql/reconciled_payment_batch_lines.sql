WITH judged AS (
    SELECT line.*, link.* EXCLUDE (payment_batch_line_id, payment_batch_id, market_code, primary_reference, line_total),
        if(line.primary_reference IS NULL, ['MISSING_REFERENCE', 'DATA_QUALITY_QUEUE'],
            ['CHECK', 'CHECK_QUEUE', 'CHECK'])
            AS open_verdict,
        CASE
            WHEN match_rule IS NULL THEN open_verdict
            WHEN transaction_status = 'Rejected' THEN ['REJECTED', 'REJECTED', 'REJECTED_CARD_TRANSACTION']
            WHEN match_priority >= 10 THEN [match_rule, 'REVIEW', match_rule]
            ELSE ['MATCH', 'READY']
        END AS verdict
    FROM payment_batch_keys line LEFT JOIN all_reconciliation_matches link USING (payment_batch_line_id)
)
SELECT payment_batch_line_id, payment_batch_id, transaction_date, market_code, channel_type, customer_name,
    customer_number, item_description, line_total,
    sum(line_total) OVER (PARTITION BY payment_batch_id) AS payment_batch_total,
    invoice_ref, reservation_ref, acquirer_reference, primary_reference, reference_parse_status,
    receipt_line_id, receipt_ref, receipt_date, receipt_channel, transaction_status AS receipt_status,
    receipt_exception_type, reference_resolution_method, match_rule, receipt_amount, variance_amount,
    verdict[1] AS match_status, verdict[2] AS workflow_queue,
    coalesce(receipt_ref, open_verdict[1]) AS reconciliation_target, verdict[3] AS review_reason
FROM judged
