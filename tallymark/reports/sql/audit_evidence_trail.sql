SELECT payment_batch_line_id, receipt_line_id, link.payment_batch_id, link.receipt_ref, link.invoice_ref,
    reservation_ref,
    match_rule, match_status, receipt_exception_type,
    raw_line.item_description AS source_description, raw_receipt.your_reference AS provider_reference,
    entry.gateway_token, min(entry.export_date) AS mapping_export_date, note_id, reviewer, decision
FROM reconciled_payment_batch_lines link
JOIN raw_payment_batches raw_line USING (payment_batch_line_id)
JOIN raw_receipts raw_receipt USING (receipt_line_id)
JOIN receipt_line_references receipt USING (receipt_line_id)
LEFT JOIN latest_review_notes USING (payment_batch_line_id)
LEFT JOIN usable_gateway_entries entry
    ON match_rule IN ('GATEWAY_TOKEN_RESOLUTION', 'CANCELLATION_FEE') AND entry.gateway_token = receipt.gateway_token
    AND entry.market_code = receipt.market_code AND merchant_reference = reservation_ref
GROUP BY ALL
