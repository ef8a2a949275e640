"""cinelake: a Spark-native lakehouse for movie catalog, rating and playback analytics.

Raw exports (catalog, ratings, tags, links, daily playback batches) are loaded into
bronze tables, conformed into silver dimensions and facts, and summarised into gold
marts.  Data-quality checks, table history (snapshots, time travel, rollback, expiry),
day partitioning, compaction, incremental upserts, streaming ingestion and rating
models all run as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
