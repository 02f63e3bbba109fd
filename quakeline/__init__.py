"""quakeline: a Spark engine for daily seismic event feeds.

Feed CSV responses are landed as partitioned raw Parquet, conformed into a
typed operational event table, and rolled up into daily marts (event count
and mean magnitude) that can be refreshed by day, backfilled over a range,
or kept current with Structured Streaming.
"""

__version__ = "0.1.0"
