"""millrace: batch and streaming data jobs for a message-driven inspection plant, on Spark.

The package is a set of plain functions, DataFrame in and DataFrame out:

- ``functions``  column expressions (token splitting, UTF-8 decoding, strict number parsing, time formatting, JSON).
- ``sources``    readers for tables, text, CSV, log and binary files, and parsers for raw lines.
- ``sinks``      writers for CSV, text, key/value text, hourly buckets and blob tables.
- ``operators``  reusable relational, ordering, window, iteration, message, keyed-table and UDF operators.
- ``streaming``  Structured Streaming jobs that can restart from their checkpoints.
- ``plans``      the named jobs over the plant's tables; each takes ``(spark, base)`` where ``base`` is the
                 folder holding ``<table>.parquet``.
"""

__version__ = "0.1.0"
