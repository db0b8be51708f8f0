SELECT * FROM reconciled_receipt_lines WHERE linked_payment_batch_line_count = 0
