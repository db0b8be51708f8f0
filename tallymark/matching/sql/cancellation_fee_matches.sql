SELECT * EXCLUDE (variance_amount) FROM all_reconciliation_matches WHERE match_rule = 'CANCELLATION_FEE'
