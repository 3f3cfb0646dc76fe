"""From raw documents to packed training sequences."""

from __future__ import annotations

from uuid import uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.language import UNKNOWN, has_letter, identify, train
from tidewell.llm.lines import drop_repeated_lines
from tidewell.llm.mixing import mix_sources
from tidewell.llm.packing import pack_documents
from tidewell.llm.simhash import near_copies
from tidewell.llm.text import sha256, text_or_empty
from tidewell.operators.lineage import checkpoint_folder


def _with_row(docs: DataFrame, *names: str) -> DataFrame:
    """Each document as one column ``row``, next to the named ones: no name in it can clash with a stage's own."""
    return docs.select(F.struct("*").alias("row"), *names)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose language is clear.

    Languages are learned from the documents that name theirs.  If none does,
    every document with letters stays.
    """

    @F.pandas_udf("boolean")
    def written(texts: pd.Series) -> pd.Series:
        return texts.map(has_letter)

    text, model = text_or_empty("text"), train(docs)
    if model is None:
        return docs.where(written(text))
    found = _with_row(docs, identify(text, model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNKNOWN) & ~F.col("found.ambiguous")).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one has; ``n_chars``, if there, counts what is left."""
    # the row goes without its text, which stands next to it already
    bare = F.col("row").withField("text", F.lit(None).cast("string"))
    kept = drop_repeated_lines(_with_row(docs, "doc_id", "text").withColumn("row", bare))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest doc_id.

    Rows without doc_id are compared like all others and come after those that have
    one, so such a row stays if no row with a doc_id is a near copy of it.  Among
    rows with the same doc_id, or none, hashes of their content decide.
    """
    place = F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        sha256(text_or_empty("text")).alias("text_hash"),
        F.xxhash64(F.struct("*")).alias("row_hash"),
    )
    placed = _with_row(docs, place.alias("place"), "text")
    first = near_copies(placed.select(F.col("place").alias("doc_id"), "text")).select(F.col("component_id").alias("place")).distinct()
    # rows that are equal in every column have the same place
    return placed.join(first, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice.

    Second copies follow after all first ones of a task, so that packing, which goes
    by this order, doesn't put both into one sequence.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    taken = _with_row(docs, "doc_id").join(copies, F.expr("doc_id <=> mixed_id")).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return repeated.sortWithinPartitions("copy").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, piece by piece."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder.

    What a stage returns is written below the session's checkpoint folder, and the
    next one reads it, so a lost executor repeats a part of one stage at most.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid4()}"
    for name, stage in STAGES[:-1]:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
