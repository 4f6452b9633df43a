"""Machine learning models trained on the trip archive."""
