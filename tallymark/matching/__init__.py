"""The matching cascade: exact matches, then refund-and-fee pairs, then over- and underpayments."""
