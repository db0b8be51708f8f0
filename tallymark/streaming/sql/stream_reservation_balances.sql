SELECT market_code, reservation_ref, count(line_total) AS line_count, ifnull(sum(line_total), 0) AS expected_amount,
    count(gross_amount) AS receipt_line_count, ifnull(sum(gross_amount), 0) AS received_amount,
    expected_amount - received_amount AS balance
FROM (
    SELECT market_code, reservation_ref, line_total FROM parsed_payment_batch_lines
    UNION ALL BY NAME
    SELECT market_code, reservation_ref, gross_amount FROM parsed_receipt_lines WHERE transaction_status = 'Accepted'
)
WHERE market_code IS NOT NULL AND reservation_ref IS NOT NULL
GROUP BY market_code, reservation_ref HAVING balance != 0
