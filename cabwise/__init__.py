"""cabwise: trip-record ingestion and reporting on Apache Spark.

The package loads monthly taxi trip files repeatably (typed layouts, MD5 row
keys, source-file lineage, insert-only merges), backfills and streams new
files, and reports on trips, zones and a JSON product feed.  Every job is a
DataFrame plan: Catalyst prunes columns, pushes filters into Parquet scans and
chooses join strategies; no job funnels data through the driver.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sinks", "sources", "streaming"]
