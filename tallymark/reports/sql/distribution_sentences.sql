WITH amounts AS (
    SELECT *, false AS is_total FROM labelled_splits
    UNION ALL BY NAME
    SELECT 'PAYMENT_BATCH' AS side, payment_batch_id AS object_id, sum(payment_batch_total) AS linked_amount,
        true AS is_total
    FROM reconciliation_by_payment_batch GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'RECEIPT' AS side, receipt_ref AS object_id, sum(receipt_total) AS linked_amount, true AS is_total
    FROM reconciliation_by_receipt GROUP BY ALL
),
written AS (
    SELECT *, reverse(regexp_replace(reverse(ifnull(linked_amount, 0)::VARCHAR), '([0-9]{3})\B', '\1,', 'g')) AS money
    FROM amounts WHERE object_id IS NOT NULL
)
SELECT side, object_id,
    object_id || ' total ' || total || ' is split across '
    || if(len(entries) > 1, array_to_string(entries[:-2], ', ') || ', and ', '') || entries[-1] || '.' AS sentence
FROM (
    SELECT side, object_id, any_value(money) FILTER (is_total) AS total, list(
        ifnull(target_code, 'None') || ' ' || money
        ORDER BY transaction_date, target_code, market_code, channel_type, linked_amount
    ) FILTER (NOT is_total) AS entries
    FROM written GROUP BY ALL
)
