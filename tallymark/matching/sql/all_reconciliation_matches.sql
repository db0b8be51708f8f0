SELECT * FROM amount_variance_matches
UNION ALL BY NAME
SELECT * FROM exact_matches
UNION ALL BY NAME
SELECT * EXCLUDE (refund_line_id, fee_line_id, refund_amount, fee_amount)
        RENAME (reservation_ref AS primary_reference, expected_receipt_amount AS receipt_amount),
    unnest([refund_line_id, fee_line_id]) AS payment_batch_line_id, unnest([refund_amount, fee_amount]) AS line_total,
    'E_COMMERCE' AS payment_batch_channel, 'E_COMMERCE' AS receipt_channel,
    'CANCELLATION_FEE' AS match_rule, 10 AS match_priority
FROM cancellation_fee_pairs
