"""Data quality checks for records that would distort the reports."""
