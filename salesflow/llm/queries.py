"""The operators applied to a folder of tables, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import mixing, near_duplicates, neighbours, packing, quality, recipes, repeats, urls, warc, whitening
from salesflow.llm.common import load


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the strict policy's verdict for every document."""
    entries = quality.ledger(load(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STRICT).alias("kept"),
        "failures",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and its source's target."""
    mixed = mixing.mix(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by the rules or by its aliases."""
    return urls.judge(load(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses and keeps when repeated passages are cut out."""
    cut = repeats.remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicates(load(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = packing.packed_pieces(load(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page after a round trip through web archives and their index."""
    return warc.archived_pages(load(spark, data_dir, "pages"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    found = recipes.equal_texts(load(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's place on the four strongest components, in standard deviations."""
    found = whitening.whiten(load(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
