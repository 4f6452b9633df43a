"""Jobs that convert between raw text files and typed tables."""
