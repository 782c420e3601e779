"""Reusable DataFrame operators that tolerate skewed keys."""
