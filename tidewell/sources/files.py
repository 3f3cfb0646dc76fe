"""Landed files: text lines and delimited records, as batches or as streams.

The feed tables already hold landed lines; these readers are for the folders
themselves.  Delimited files are read with Spark's CSV source configured from
a registry entry (delimiter, quote, header, comment, strict or lenient), with
every field declared as a string so no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.sources.feeds import Source

MALFORMED = "__malformed"


def read_lines(spark: SparkSession, path: str, stream: bool = False, files_per_batch: int = 1) -> DataFrame:
    """One row per line (column ``value``) of the text files under ``path``, with the file's name."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if stream else spark.read
    return reader.text(path).withColumn("file_name", F.col("_metadata.file_path"))


def csv_options(source: Source) -> dict[str, str]:
    """Spark CSV options equivalent to a registry entry's settings."""
    opts = {
        "sep": source.field_delimiter or ",",
        "header": "true" if source.skip_header else "false",
        "mode": "DROPMALFORMED" if source.lenient else "FAILFAST",
        # an empty field is the empty string, not null
        "emptyValue": "",
        "nullValue": "\u0000",
    }
    # without a declared quote character, quotes are ordinary characters
    opts["quote"] = source.quote_char if source.quote_char else "\u0000"
    if source.comment_prefix and len(source.comment_prefix) == 1:
        opts["comment"] = source.comment_prefix
    elif source.comment_prefix:
        # Spark knows comments of one character only; read_delimited tells longer ones from records
        opts |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
    return opts


def read_delimited(spark: SparkSession, path: str, source: Source, stream: bool = False, files_per_batch: int = 1) -> DataFrame:
    """Records of the delimited files under ``path`` as string fields named by the registry entry.

    A malformed record is dropped if the source is lenient and an error if not.
    """
    schema = ", ".join(f"`{n}` string" for n in source.field_names)
    long_prefix = source.comment_prefix if source.comment_prefix and len(source.comment_prefix) > 1 else None
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch) if stream else spark.read
    df = reader.schema(schema + f", {MALFORMED} string" * bool(long_prefix)).options(**csv_options(source)).csv(path)
    if long_prefix:
        start = F.coalesce(F.col(MALFORMED), F.col(f"`{source.field_names[0]}`"), F.lit(""))
        df = df.where(~start.startswith(long_prefix))
        if source.lenient:
            df = df.where(F.col(MALFORMED).isNull())
        else:
            report = F.raise_error(F.concat(F.lit("Malformed record: "), F.col(MALFORMED))).cast("boolean")
            df = df.where(F.when(F.col(MALFORMED).isNull(), True).otherwise(report))
    # no text is configured to mean null, so a null field was an empty one
    return df.select(*[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in source.field_names])


def register_source(spark: SparkSession, tables_dir: str, source_name: str) -> str:
    """Expose one registered input as a temporary view named after it; returns the view name."""
    from tidewell.plans.feeds import source_rows_by_name

    view = source_name.replace("-", "_")
    source_rows_by_name(spark, tables_dir, source_name).createOrReplaceTempView(view)
    return view
