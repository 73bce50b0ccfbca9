"""clickpulse: clickstream analytics on Spark.

Batch and Structured Streaming jobs over a mobile shop app's log: parsing
and validating the raw JSON feed, deduplicating redelivered records,
repairing new-visitor flags, daily first visits and unique visitors,
exact and estimated distinct counts, skew-safe per-device counts, tumbling
and sliding windows, order analytics and repeatable load-test generators.
Every operator is a ``DataFrame -> DataFrame`` function built on Spark's
public DataFrame API.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
