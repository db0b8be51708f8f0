-- Open lines with the accepted, unlinked receipt rows that agree in market, amount and date.
SELECT line, receipt, abs(line.transaction_date - receipt.transaction_date)::INTEGER AS day_gap
FROM reconciled_payment_batch_lines line
JOIN channel_rules USING (channel_type)
JOIN unlinked_receipt_lines receipt ON receipt.market_code = line.market_code AND gross_amount = line_total
WHERE match_rule IS NULL AND transaction_status = 'Accepted' AND day_gap <= date_window_days
