"""Reusable DataFrame operators: joins, ordering, table changes, profiling, text counts."""
