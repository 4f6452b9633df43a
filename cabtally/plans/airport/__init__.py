"""Analyses built on the airport report."""
