"""Alarm analytics on Spark: parse alarm records, count them by type, node and hour, and serve the series."""
