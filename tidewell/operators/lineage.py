"""Materializing an intermediate result that several steps read.

Spark recomputes a DataFrame for every branch that reads it unless the
branches happen to share an identical shuffle.  ``materialize`` writes the
result once with ``checkpoint()``, which also cuts the lineage, so a lost
executor does not replay the whole plan.

The files go to the folder that ``spark.checkpoint.dir`` names.  Where a
session names none, they go below its warehouse, which a cluster's machines
share as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder for intermediate results."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it back."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
