"""Domain-agnostic DataFrame operators, parameterized by keys and columns.

Each operator assumes that keys may be heavily skewed and documents how it handles the skew.
"""
