"""Analyses built on the long-trip report."""
