"""The operators with production settings, each applied to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.encoding import decode_documents, encode_documents
from tidewell.llm.exact import exact_copies
from tidewell.llm.language import detect_languages
from tidewell.llm.lines import line_digests
from tidewell.llm.manifest import merkle_manifest, row_digest
from tidewell.llm.mixing import mix_sources
from tidewell.llm.neighbours import nearest_by_product
from tidewell.llm.packing import pack_documents
from tidewell.llm.passages import passage_digests
from tidewell.llm.quality import score_quality
from tidewell.llm.search import ranked_search
from tidewell.llm.simhash import near_copies
from tidewell.llm.text import lower_ascii


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from 0: it depends on its id alone."""
    return F.crc32(doc_id.cast("string")) % folds


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its lines other documents hold before it, and what is left."""
    return line_digests(_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_product(vectors.where("vec_id % 20 = 0"), vectors, k=20, scale=64)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes lie in passages of an earlier document, and what is left."""
    return passage_digests(_table(spark, tables_dir, "documents"))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the newest document with the same text."""
    return exact_copies(_table(spark, tables_dir, "documents"), stays="largest")


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and the first document of its group of near copies."""
    return near_copies(_table(spark, tables_dir, "documents"), words_per_shingle=3, max_bits=2)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words the mix takes from it, repeats included."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), weights=(5.0, 2.0, 1.0), share=1.5, most=2)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate"
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language, learned from three quarters of the documents."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (fold(F.col("doc_id"), 4) == 2).alias("held_out")
    )
    return detect_languages(docs, docs.where("not held_out")).drop("text", "lang")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the chance that it is of good quality, learned from four fifths of the labels."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    )
    labels = _table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return score_quality(docs, docs.where("not held_out"), labels).drop("text")


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its proof that it belongs to the dataset; a third are shown in lower case and must fail if that changes them."""
    docs = _table(spark, tables_dir, "documents")
    shown = F.when(fold(F.col("doc_id"), 3) == 0, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select(
        F.col("lang").alias("part"),
        F.col("doc_id").cast("long").alias("id"),
        row_digest(*first, F.col("text")).alias("leaf"),
        row_digest(*first, shown).alias("shown"),
    )
    return merkle_manifest(rows).withColumnRenamed("id", "doc_id")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the digests of its token ids and of the text that they decode to."""
    done = decode_documents(encode_documents(_table(spark, tables_dir, "documents")))
    n_tokens = F.expr("octet_length(token_ids) div 4").alias("n_tokens")
    return done.select("doc_id", n_tokens, F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that have most in common with each benchmark item."""
    return ranked_search(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"), k=50)
