SELECT transaction_date, market_code, channel_type, receipt_exception_type, count() AS receipt_line_count,
    sum(COLUMNS(['gross_amount', 'net_amount']))
FROM (SELECT DISTINCT ON (receipt_line_id) * FROM parsed_receipt_lines)
WHERE receipt_exception_type != 'STANDARD_PAYMENT' GROUP BY ALL
