SELECT * EXCLUDE (side) RENAME (object_id AS receipt_ref) FROM breakdowns WHERE side = 'RECEIPT'
