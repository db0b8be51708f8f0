SELECT * FROM parsed_payment_batch_lines ANTI JOIN exact_matches USING (payment_batch_line_id)
