"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All but the last return documents again, with the columns
they came with.  Ids may be null or repeated, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import mixing, near_duplicates, packing, quality, repeats
from salesflow.llm.common import load, stored

#: Passages of this many bytes, about 50 words, are cut wherever they repeat.
PASSAGE_BYTES = 250

#: The columns that the operators read; all others pass through.
USED = ["doc_id", "text", "source"]


def bundled(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``source``, and all other columns in one, so that no name can clash with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*others, F.lit(0).alias("none")).alias("__others"))


def unbundled(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in USED else F.col("__others").getField(c).alias(c) for c in columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule; a null text does."""
    return unbundled(quality.ledger(bundled(docs)).filter(quality.passes(quality.STRICT)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, the one with the least id, of every class of near duplicates.

    Ids may be null or repeated, so rows get keys of their own, stored first.
    """
    keyed = stored(bundled(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    classes = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    ids = keyed.select("row_key", "doc_id")
    placed = classes.select(F.col("doc_id").alias("row_key"), "class_id").join(ids, "row_key")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    first = placed.groupBy("class_id").agg(least["row_key"].alias("row_key")).select("row_key")
    return unbundled(keyed.join(first, "row_key", "left_semi"), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occur again, in the same document or another.

    Documents of which no word is left go; those that lose nothing stay as they are.
    """
    cut = repeats.remove_repeats(bundled(docs), PASSAGE_BYTES)
    # A cut may part the bytes of a character; what is left of it goes too.
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    cut = cut.withColumn("text", text).filter((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    cut = unbundled(cut, docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that every source has its share; a null source is one of its own."""
    return unbundled(mixing.repeated(bundled(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences; an empty or null text is its end mark alone."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
