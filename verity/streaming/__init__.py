"""Structured Streaming jobs over arriving load files: per-day rule counts
(stateful, restartable) and per-day volumes (an idempotent ledger)."""
