"""Readers and writers for tables, text files and intermediate results."""
