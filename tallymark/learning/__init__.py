"""Models trained on historical reconciliation data."""
