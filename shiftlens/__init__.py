"""Feature engineering for a shift-work marketplace, written as Spark DataFrame jobs.

The package turns the operational tables of a marketplace (workers, businesses,
shift postings, the worker event log and the app clickstream) into daily
machine-learning feature vectors, plus the data checks, snapshot, backfill and
export jobs around them.

Layout:

- ``sources``   typed table reads, seeds, table publishing, snapshots, exports,
                period backfill, compaction and file-layout profiles
- ``functions`` column expressions: calendar arithmetic, text, geography, keys
- ``operators`` DataFrame -> DataFrame building blocks: shaping, joins,
                point-in-time joins, aggregates, windows, set operations, checks
- ``plans``     the feature pipelines composed from the operators
- ``streaming`` Structured Streaming versions of the ingest and rollup jobs
- ``jobs``      one ``(spark, root)`` entry point per named job
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
