"""Data quality checks for the feeds and stored tables."""
