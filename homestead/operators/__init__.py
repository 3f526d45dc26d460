"""Reusable DataFrame operators: keyed lookups, id allocation, corrections, diffs, graphs."""
