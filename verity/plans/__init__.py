"""Whole jobs built from operators: rule planning and per-table scoring, runs
and audit records, config checks and merges, quality gates and rule
suggestions."""
