SELECT market_code, reconciliation_outcome, count() AS payment_batches,
    ifnull(sum(payment_batch_total), 0) AS payment_batch_amount, sum(linked_receipt_total) AS linked_amount,
    sum(open_line_total) AS open_amount
FROM reconciliation_by_payment_batch GROUP BY ALL
