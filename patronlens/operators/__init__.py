"""Domain-agnostic DataFrame operators.

All operators are designed for skewed data, where one key may account for a large share of the rows.
"""
