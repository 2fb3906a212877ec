"""Operators that turn a raw corpus into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as empty, and
columns that an operator does not use are ignored regardless of their names. Nothing else in the
library imports this package.
"""
