"""Reusable relational operators: surrogate keys, key lookups and key audits."""
