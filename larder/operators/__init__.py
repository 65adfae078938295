"""Reusable DataFrame operators: joins, lookups, windows, spines, as-of, history, checks."""
