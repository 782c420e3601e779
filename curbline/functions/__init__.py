"""Column expressions for timestamps, amounts, codes and raw strings.

All use only Spark's built-in functions, so rows are never serialized out of the JVM.
"""
