"""Structured Streaming jobs over incoming Parquet files.

Date labels can be days old by design, and pages are redelivered days late, so no job uses a watermark: it
would silently drop this late data. Any state beyond one row per instrument is kept in day-partitioned
tables, and each micro-batch reads only the partitions it affects. Every batch handler is idempotent, which
turns Spark's at-least-once batch delivery into exactly-once results.
"""
