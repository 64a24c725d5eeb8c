"""Structured Streaming jobs over directories of incoming Parquet files.

A newly discovered sensor arrives with years of history, so no stream uses a watermark and late data is never
dropped. Row-level state is kept in tables next to each report, partitioned by time and sensor. A micro-batch reads
and writes only the partitions its rows belong to, so its cost is independent of the length of the history.
"""
