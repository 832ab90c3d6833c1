"""Packing tokenised texts into sequences of one length with almost no padding.

Texts are cut into full sequences and a rest.  The lengths of all pieces form a
histogram, and a linear program over cutting patterns (sets of lengths that fill
one sequence) finds how often to use which.  Patterns are found as needed: a
knapsack prices them.  Whole uses of a pattern are dealt to the pieces by their
rank within their length; the few pieces left by rounding are joined end to end
and cut at the sequence length.

A null text is an empty one and still has its end mark.  Repeated rows are texts
of their own.  Other columns are ignored; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import stored

LENGTH, END_ID = 2048, 1
#: Lengths are planned in steps of this many tokens.
STEP = 8
#: How the vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct parts of texts that a worker remembers the ids of (about 50 MB), and pieces ranked in one task.
REMEMBERED, RANKED = 250_000, 50_000
#: Texts that are split and encoded in one go.
TOGETHER = 200


@lru_cache(maxsize=1)
def encoder(vocabulary: str):
    """A function from some texts to the ids of each, as little-endian 32-bit numbers.

    A worker process keeps it, with the ids it has seen, from task to task.
    """
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    words = regex.compile(SPLIT).findall
    # The vocabulary's own control tokens are found first; what lies between them is split by itself.
    control = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    around = regex.compile("|".join(f"({regex.escape(token)})" for token in sorted(control, key=len, reverse=True)) or r"(?!)").split
    known: dict[str, bytes] = {}

    def split(text: str) -> list[str]:
        if not any(token in text for token in control):
            return words(text)
        pieces = [piece for piece in around(text) if piece]
        return [part for piece in pieces for part in ([piece] if piece in control else words(piece))]

    def encode(texts: list[str]) -> list[bytes]:
        parts = [split(text) for text in texts]
        distinct = set().union(*parts)
        if len(known) > REMEMBERED:
            known.clear()
        new = [part for part in distinct if part not in known]
        for part, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[part] = np.array(found.ids, "<u4").tobytes()
        return [b"".join([known[part] for part in some]) for some in parts]

    return encode


def tokenise(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``length`` ids: ``row``, ``doc_id``, ``doc_tokens``, ``start``, ``size``, ``ids``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            texts = [text or "" for text in batch["text"]]
            encoded = (ids for i in range(0, len(texts), TOGETHER) for ids in encode(texts[i:i + TOGETHER]))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                n = len(ids) // 4
                out += [(row, doc_id, n, s, min(length, n - s), ids[4 * s:4 * (s + length)]) for s in range(0, n, length)]
                row += 1
            yield pd.DataFrame(out, columns=["row", "doc_id", "doc_tokens", "start", "size", "ids"])

    return docs.select("doc_id", "text").mapInPandas(run, "row long, doc_id long, doc_tokens long, start long, size long, ids binary")


def _best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each width 1, 2, ... for the greatest value within ``capacity``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = values[:room] + best[room - 1::-1][:room]
        pick = int(np.argmax(worth))
        best[room], last[room] = best[room - 1], 0
        if worth[pick] > best[room]:
            best[room], last[room] = worth[pick], pick + 1
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return pattern


def cutting_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Patterns with whole numbers of uses that together take at most ``demand`` pieces of each width.

    ``demand[i]`` is the number of pieces of width i + 1; a sequence is as wide
    as the longest.  Solved by column generation with a revised simplex method.
    """
    capacity = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    patterns = np.zeros((capacity, len(used)), np.int64)
    patterns[used, np.arange(len(used))] = capacity // (used + 1)
    inverse = np.diag(1.0 / patterns[used, np.arange(len(used))])
    uses = inverse @ demand[used]
    for _ in range(40 * len(used)):
        prices = np.zeros(capacity)
        prices[used] = inverse.sum(0)
        pattern = _best_pattern(prices, capacity)
        if prices @ pattern <= 1 + 1e-7:
            break
        change = inverse @ pattern[used]
        ratio = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
        leaves = int(np.argmin(ratio))
        step = ratio[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    whole, left, out = np.floor(uses + 1e-9).astype(np.int64), demand.copy(), []
    for times, pattern in zip(whole, patterns.T):
        taken = pattern > 0
        times = min(int(times), int((left[taken] // pattern[taken]).min()))
        if times:
            left -= times * pattern
            out.append((times, pattern))
    return out


def _ranked(pieces: DataFrame) -> DataFrame:
    """Pieces with their ``rank`` within their width: 0, 1, ... without gaps."""
    parts = pieces.count() // RANKED + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row", "start"), F.lit(parts)))
    sizes = dealt.groupBy("width", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("width").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("width", "part").orderBy("row", "start")) - 1
    return dealt.withColumn("within", within).join(sizes.select("width", "part", before.alias("before")), ["width", "part"]).withColumn(
        "rank", F.col("before") + F.col("within")).drop("part", "within", "before")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Places for pieces (``row``, ``start``, ``size``).

    Returns ``row``, ``start``, ``skip`` (ids of the piece before this part),
    ``length``, ``sequence_id`` and ``offset``; only parts of the few pieces
    that are cut again have another length than their piece.
    """
    spark, capacity = pieces.sparkSession, length // STEP
    ranked = stored(_ranked(pieces.select("row", "start", "size", F.ceil(F.col("size") / STEP).cast("int").alias("width"))), "packing-ranks")
    demand = np.zeros(capacity, np.int64)
    for row in ranked.groupBy("width").count().collect():
        demand[row["width"] - 1] = row["count"]
    slots, taken, sequence = [], np.zeros(capacity, np.int64), 0
    for times, pattern in cutting_patterns(demand):
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            slots.append((int(i) + 1, int(taken[i]), int(taken[i]) + times * each, each, sequence))
            taken[i] += times * each
        sequence += times
    plan = F.broadcast(spark.createDataFrame(slots, "width int, low long, high long, each long, first long"))
    ends = spark.createDataFrame([(i + 1, int(n)) for i, n in enumerate(taken)], "width int, planned long")
    ranked = ranked.join(F.broadcast(ends), "width")

    in_plan = ranked.filter("rank < planned").join(plan, "width").filter("rank >= low AND rank < high")
    placed = in_plan.select("row", "start", F.lit(0).cast("long").alias("skip"), F.col("size").alias("length"),
                            F.expr("first + (rank - low) DIV each").alias("sequence_id"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "row", "start")
    placed = placed.withColumn("offset", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))

    # Rounding leaves fewer pieces than a sequence has per pattern, and no more patterns than widths.
    line = Window.orderBy("row", "start").rowsBetween(Window.unboundedPreceding, 0)
    rest = ranked.filter("rank >= planned").withColumn("at", F.sum("size").over(line) - F.col("size"))
    cut = rest.withColumn("nth", F.explode(F.expr(f"sequence(at DIV {length}, (at + size - 1) DIV {length})")))
    low, high = F.greatest("at", F.col("nth") * length), F.least(F.col("at") + F.col("size"), (F.col("nth") + 1) * length)
    poured = cut.select("row", "start", (low - F.col("at")).alias("skip"), (high - low).alias("length"),
                        (F.col("nth") + sequence).alias("sequence_id"), (low - F.col("nth") * length).alias("offset"))
    return placed.unionByName(poured)


def packed_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Every piece of every text with its place and the CRC-32 of its ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(tokenise(docs, vocabulary, length), "packing-pieces")
    places = stored(pack(pieces, length), "packing-places")
    whole = pieces.select("row", "start", "size", "doc_id", "doc_tokens", F.crc32("ids").alias("ids_crc32"))
    joined = whole.join(places, ["row", "start"])
    same = joined.filter("length = size").drop("size")
    ids = pieces.select("row", "start", "ids")
    part = F.substring("ids", (F.col("skip") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    parts = ids.join(F.broadcast(joined.filter("length < size").drop("size")), ["row", "start"]).withColumn("ids_crc32", F.crc32(part)).drop("ids")
    return same.unionByName(parts).withColumn("start", F.col("start") + F.col("skip")).drop("skip")
