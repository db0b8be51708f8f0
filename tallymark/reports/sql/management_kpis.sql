SELECT
    (SELECT ifnull(sum(line_total), 0) FROM line_outcomes ANTI JOIN allocatable_batches USING (payment_batch_id))
        AS open_batch_amount,
    (SELECT count() FROM line_outcomes WHERE match_status != 'MATCH') AS review_items,
    (SELECT count(DISTINCT receipt_line_id) FROM parsed_receipt_lines WHERE receipt_exception_type = 'CHARGEBACK')
        AS chargebacks,
    (SELECT ifnull(sum(line_total), 0) FROM line_outcomes WHERE match_status = 'MATCH') AS matched_amount
