"""Data quality checks for the pages, the feed and the warehouse."""
