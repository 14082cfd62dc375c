"""Reusable DataFrame operators: keyed dedup, exact and sketch quantiles, cleaning
statistics, keyed upsert, and gap-free numbering without single-task windows."""
