WITH original AS (SELECT DISTINCT * EXCLUDE (export_date) FROM raw_receipts),
winner AS (
    SELECT DISTINCT ON (receipt_line_id) loaded.* EXCLUDE (record_id, file_name, line_number, load_status), record_id
    FROM load_receipt_files loaded JOIN receipt_file_lines USING (record_id)
    WHERE load_status = 'LOADED' ORDER BY landed_at DESC, record_id DESC
),
differing AS (SELECT * EXCLUDE (record_id) FROM winner EXCEPT SELECT * FROM original)
SELECT *, NULL::BIGINT AS record_id, 'UNCHANGED' AS merge_action FROM original ANTI JOIN winner USING (receipt_line_id)
UNION ALL
SELECT *, CASE
    WHEN receipt_line_id NOT IN (SELECT receipt_line_id FROM original) THEN 'INSERTED'
    WHEN receipt_line_id IN (SELECT receipt_line_id FROM differing) THEN 'UPDATED'
    ELSE 'UNCHANGED'
END
FROM winner
