"""Reconciliation controls: escalations, exception reviews, source data checks, validation and impact analysis."""
