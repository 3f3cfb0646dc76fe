"""Named jobs.  Each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the feed tables as ``<name>.parquet``.  The jobs read
only the columns they need, so Parquet scans are pruned and filters pushed.
"""
