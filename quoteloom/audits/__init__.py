"""Data quality reports on a collector's fetches, tick feed and stored tables."""
