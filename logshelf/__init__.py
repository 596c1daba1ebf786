"""logshelf: turn message logs into query-ready archive tables on Spark.

The library reads topic partitions of a message log (a broker stream or its
Parquet copy), routes every message to a directory by offset, broker time or a
time field inside its payload, writes exact-named archive files exactly once,
and audits the archive: progress, lag, gaps, duplicates and completion markers.

Every job is a plain function from DataFrames to a DataFrame, so the same code
serves a Structured Streaming micro-batch and a batch backfill.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
