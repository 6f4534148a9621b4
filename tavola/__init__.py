"""tavola: a Spark-native warehouse for restaurant-listing feeds.

Nested JSON feeds are flattened and typed, each delivery becomes a dated
snapshot partition, and a summary keeps every restaurant's latest valid
record with its country, rating colour and cuisine class, partitioned by
batch and country. Around that core sit delimited-text staging, a run log,
incremental (streaming) ingest and reports over the snapshots.
"""

__version__ = "0.1.0"
