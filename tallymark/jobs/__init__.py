"""Jobs that write to storage: builds, exports, warehouse loads, corrections and the daily reconciliation."""
