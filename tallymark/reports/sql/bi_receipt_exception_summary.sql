SELECT transaction_date, market_code, channel_type, receipt_exception_type, count() AS receipt_line_count,
    sum(COLUMNS(['gross_amount', 'net_amount']))
FROM receipt_exception_classification GROUP BY ALL
