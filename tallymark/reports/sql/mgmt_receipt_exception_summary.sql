SELECT transaction_date, market_code, channel_type, receipt_exception_type, count() AS receipt_lines,
    sum(COLUMNS(['gross_amount', 'net_amount']))
FROM seed_receipt_exceptions GROUP BY ALL
