"""Reusable DataFrame operators: joins, top-k, as-of lookups, ranking and iterative graph loops."""
