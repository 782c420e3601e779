"""Readers for stored tables, delivered CSV files, JSON records and trip messages."""
