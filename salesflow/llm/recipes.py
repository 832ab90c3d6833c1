"""Groups of equal texts, found by comparing lists of chunk identifiers.

Texts count as equal if they are the same after lower-casing A-Z.  Every text is
cut into chunks where its own content says so: at the first end of a sentence or
line after ``LEAST`` characters.  A text thus becomes a *recipe*, the ordered
list of its chunks' identifiers, and a chunk that many texts share is stored and
moved once.

An identifier is a 64-bit hash.  The distinct chunks are grouped by it, so that
two chunks with one hash are found and told apart by a number that joins the
hash.  Texts are equal exactly if their recipes are: no text is compared with, or
sent to, another.

A null text is an empty one, and all empty texts are equal.  Rows are told apart
by keys of their own: of rows that share an id, and of rows without one, exactly
one per group stays.  Other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import stored

#: Characters of a chunk before it may end, and at which it ends in any case.
LEAST, MOST = 256, 4096
CHUNK = rf"(?s).{{{LEAST},{MOST - 1}}}?[.!?\n。]|.{{1,{MOST}}}"


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # only ASCII, where lower() changes nothing else
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def recipes(docs: DataFrame, fingerprint: Callable[[Column], Column] = identifier) -> DataFrame:
    """``row``, ``doc_id``, ``sha256`` and the recipe of every text: ``hashes`` and ``numbers``.

    ``numbers`` holds position and number of the chunks whose hash is not
    theirs alone, which is hardly ever any.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), folded(F.col("text")).alias("text"))
    cut = texts.select("row", "doc_id", F.sha2("text", 256).alias("sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks"))
    cut = stored(cut.withColumn("hashes", F.transform("chunks", fingerprint)), "recipe-chunks")

    pairs = F.arrays_zip("hashes", "chunks")
    distinct = cut.select(F.inline(pairs)).toDF("hash", "chunk").distinct()
    shared = stored(distinct.groupBy("hash").agg(F.count("*").alias("texts")).filter("texts > 1").select("hash"), "recipe-collisions")
    whole, none = cut.select("row", "doc_id", "sha256", "hashes"), F.array().cast("array<struct<place:int,number:int>>")
    if shared.isEmpty():
        return whole.withColumn("numbers", none)
    placed = cut.select("row", F.posexplode(pairs).alias("place", "one")).select("row", "place", F.col("one.hashes").alias("hash"), F.col("one.chunks").alias("chunk"))
    doubtful = placed.join(shared, "hash")
    order = Window.partitionBy("hash").orderBy("chunk")
    numbered = doubtful.select("hash", "chunk").distinct().withColumn("number", F.row_number().over(order))
    numbers = doubtful.join(numbered, ["hash", "chunk"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "number"))).alias("numbers"))
    return whole.join(numbers, "row", "left").withColumn("numbers", F.coalesce("numbers", none))


def equal_texts(docs: DataFrame, fingerprint: Callable[[Column], Column] = identifier) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` of every row.

    Of each group the row with the largest id stays; rows without an id stay
    only where no row of the group has one, and ``keep_id`` is null then.
    """
    every = stored(recipes(docs, fingerprint), "recipes")
    last = F.max(F.struct(F.col("doc_id").isNotNull().alias("named"), "doc_id", "row"))
    groups = every.groupBy("hashes", "numbers").agg(F.count("*").alias("group_size"), last.alias("last")).filter("group_size > 1")
    found = every.join(groups, ["hashes", "numbers"], "left")
    alone = F.col("last").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("last.row") == F.col("row"))).alias("kept"),
        "sha256",
    )
