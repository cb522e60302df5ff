"""Readers and writers for paginated API data, JSON snapshots, the flat feed and the warehouse."""
