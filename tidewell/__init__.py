"""tidewell: ordered event-stream analytics on Spark DataFrames.

The library turns raw line feeds (person records, free text, short-message
CSV files) into typed records, rolling per-key aggregates, time windows,
watermark audits and streaming jobs.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the same code serves batch replays and, where the
operator allows it, Structured Streaming.

Subpackages
-----------
``functions``  column expressions (text, time, record parsing)
``sources``    feed tables, the source registry, delimited-line splitting, sinks
``operators``  rolling aggregates, windows, sessions, watermarks, routing, sketches
``plans``      the named jobs, each a function of ``(spark, tables_dir)``
``streaming``  Structured Streaming forms with checkpoints and state
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
