"""Readers and writers for input datasets, day-partitioned tables, exports and relational databases."""
