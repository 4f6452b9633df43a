"""Text corpus preparation for language model training: scoring, deduplication, mixing and packing.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` columns and ignore all other
columns, regardless of their names. Nothing else in the library depends on this package.
"""
