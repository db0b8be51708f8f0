SELECT * FROM unmatched_after_exact ANTI JOIN cancellation_fee_matches USING (payment_batch_line_id)
