"""The airport report and the long-trip report."""
