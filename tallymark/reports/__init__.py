"""Operational, dashboard and analyst reports for a reconciliation."""
