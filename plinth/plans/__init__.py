"""Composite jobs.  Functions ending in ``_job`` take ``(spark, root)`` where
``root`` is a folder holding the input tables as ``<name>.parquet``."""
