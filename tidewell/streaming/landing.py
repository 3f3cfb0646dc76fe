"""Land every received line exactly once as text files, one folder per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def land_lines(lines: DataFrame, sources: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each line under ``<out>/source_name=<name>/`` with Spark's exactly-once file sink.

    ``lines`` should already be free of redelivered copies
    (:func:`tidewell.streaming.sources.drop_redeliveries`).  A text file has no
    way to hold a null payload, so lost payloads are not written.  Lines of a
    source that the registry lacks go to Spark's folder for null names.
    """
    named = lines.join(sources.select("source_id", "source_name"), "source_id", "left")
    text = named.where(F.col("line").isNotNull()).select(F.col("line").alias("value"), "source_name")
    writer = text.writeStream.format("text").partitionBy("source_name").option("checkpointLocation", checkpoint).option("path", out)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
