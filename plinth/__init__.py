"""plinth: composable PySpark DataFrame operators and batch/streaming jobs.

The library covers ad-event log cleaning and request reporting, hourly JSON to
Parquet conversion (batch and incremental), time-use survey summaries, term
ranking over an article dump, k-means clustering of Q&A postings, device export
reconciliation, hourly count roll-ups, post feed merging and ranking, and
letter statistics (anagram classes, prefix-code sizes).

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the scan
and pick join strategies.  Jobs that read a folder of Parquet tables take
``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per input.
"""

__version__ = "0.1.0"
