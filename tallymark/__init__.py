"""Tallymark reconciles payment batches (expected payments) with provider receipts (actual payments) on Spark."""
