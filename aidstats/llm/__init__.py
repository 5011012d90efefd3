"""Operators for preparing text corpora: cleaning, deduplication, mixing and tokenising.

Every operator takes a DataFrame with a key and a text column and returns one
row per input row.  ``jobs`` applies each of them to a stored ``documents``
table.
"""
