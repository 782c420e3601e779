"""Data tests, load validation and audits of raw trip data."""
