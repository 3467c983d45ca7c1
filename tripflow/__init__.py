"""tripflow: taxi-trip analytics on Spark.

Loads raw trip files, stages and deduplicates them into a star schema,
computes revenue, growth and percentile marts, runs data-quality checks,
normalizes nested documents, performs incremental and merge loads, and
counts live events in watermarked windows with Structured Streaming.

Every job is a function from DataFrames to a DataFrame; I/O stays at the
edges (``tripflow.sources`` and ``tripflow.sinks``).
"""

__version__ = "0.1.0"
