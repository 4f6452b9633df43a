"""Maintenance jobs that keep the stored archive and reports up to date."""
