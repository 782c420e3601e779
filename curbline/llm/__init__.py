"""Operators that turn raw documents, pages and conversations into training data.

Most take a DataFrame and return it with result columns added. An input column with the same name
as a result column is overwritten; all others pass through unchanged.
"""
