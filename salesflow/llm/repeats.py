"""Exact removal of passages that occur twice or more in a corpus.

A byte goes if any string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another.  The steps:

1. Every string of ``length`` bytes is filed under the smallest hash of the
   short strings inside it.  Equal strings get equal hashes, and neighbouring
   strings mostly share one, so a document becomes a few *stretches*.
2. Only stretches whose short string occurs again, in them or elsewhere, can
   hold a repeat.  Byte-identical ones are counted and kept once.
3. The bytes of these stretches are dealt to shards by hash.  Each shard sorts
   its suffixes, and common prefixes of ``length`` bytes or more are repeats.
4. A hash under which very much text lies (a passage that a third of all
   documents share) is dealt to several shards.  Their sorted strings are then
   merged, and a binary search finds those that lie in more than one shard.
5. The repeated strings become byte ranges of the documents and are cut out.

Null texts are empty and lose nothing, like texts shorter than ``length``.
Repeated rows are documents of their own, so each loses all that the other has.
Other columns are passed through; columns named like an output are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored
from salesflow.llm.suffixes import Spans, common_prefixes, sliding_minimum, suffix_array

LENGTH = 400
#: Bytes of the short strings whose smallest hash files a longer one.
SEED_BYTES = 64
#: Most strings in one stretch, and most text of one hash and of one shard.
STRETCH, WIDE, SHARD = 1024, 1 << 19, 1 << 21

KEY = "seed long, h1 long, h2 long, strings int"
STRETCHES = f"row long, start int, {KEY}, seeds long"
FOUND = f"{KEY}, first int, last int, bucket int, packed binary"
#: A string of a widely dealt hash: its own hash, copies in its shard, and where it lies.
STRING = np.dtype([("w", "S16"), ("copies", "<i8"), ("seed", "<i8"), ("h1", "<i8"), ("h2", "<i8"), ("strings", "<i4"), ("first", "<i4")])


def stretches(length: int):
    """Maps batches of (row, bytes) to the stretches of every text."""

    def of_text(text: np.ndarray) -> dict[str, np.ndarray]:
        spans = Spans(text)
        shorts = spans.every(SEED_BYTES)
        least = sliding_minimum(shorts, length - SEED_BYTES + 1)
        new = np.flatnonzero(least[1:] != least[:-1]) + 1
        start = np.concatenate([[0], new])
        size = np.diff(np.append(start, len(least)))
        parts = -(-size // STRETCH)
        if (parts > 1).any():  # periodic text
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            left = np.repeat(size, parts) - part * STRETCH
            start, size = np.repeat(start, parts) + part * STRETCH, np.minimum(left, STRETCH)
        seed = least[start]
        maybe = np.zeros(1 << 16, bool)
        maybe[seed & np.uint64(0xFFFF)] = True
        value, count = np.unique(shorts[maybe[shorts & np.uint64(0xFFFF)]], return_counts=True)
        h1, h2 = spans.of(start, size + length - 1)
        return {"seeds": count[np.searchsorted(value, seed)], "start": start, "seed": seed.view(np.int64), "h1": h1.view(np.int64), "h2": h2.view(np.int64), "strings": size}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["row", "start", "seed", "h1", "h2", "strings", "seeds"]
        for batch in batches:
            found = []
            for row, raw in zip(batch["row"], batch["raw"]):
                if raw is not None and len(raw) >= length:
                    part = of_text(np.frombuffer(raw, np.uint8))
                    found.append(part | {"row": np.full(len(part["start"]), row)})
            if found:
                yield pd.DataFrame({n: np.concatenate([x[n] for x in found]) for n in names})
        Spans.release()

    return run


def _intervals(run: np.ndarray, hit: np.ndarray):
    """First and last positions in the arrays of maximal runs of hits within one stretch."""
    before = np.zeros(len(hit), bool)
    before[1:] = hit[:-1] & (run[1:] == run[:-1])
    after = np.zeros(len(hit), bool)
    after[:-1] = hit[1:] & (run[1:] == run[:-1])
    return np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)


def _search_shard(rows: list[tuple], length: int, buckets: int) -> pd.DataFrame:
    """Repeats among some stretches; of widely dealt hashes also the sorted strings, cut into buckets."""
    keys = pd.DataFrame(rows, columns=["seed", "h1", "h2", "strings", "copies", "wide", "raw"])
    text = np.frombuffer(b"".join(keys.pop("raw")), np.uint8)
    strings = keys["strings"].to_numpy(np.int64)
    base = np.cumsum(strings + length - 1) - (strings + length - 1)
    run = np.repeat(np.arange(len(keys)), strings)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)
    place = base[run] + offset

    order = suffix_array(text)
    same = np.empty(len(text), np.int64)
    same[order] = np.cumsum(common_prefixes(text, order) < length)
    same = same[place]
    weight = np.bincount(same, keys["copies"].to_numpy(np.float64)[run])[same]

    first, last = _intervals(run, weight > 1)
    out = keys.iloc[run[first]][["seed", "h1", "h2", "strings"]].assign(first=offset[first], last=offset[last], bucket=-1, packed=None)
    wide = np.flatnonzero(keys["wide"].to_numpy(bool)[run])
    if not len(wide):
        return out
    one = wide[np.unique(same[wide], return_index=True)[1]]
    halves = np.stack(Spans(text).of(place[one], length), 1)
    strings_ = np.empty(len(one), STRING)
    strings_["w"] = np.ascontiguousarray(halves.astype(">u8")).view("S16").ravel()
    strings_["copies"], strings_["first"] = weight[one], offset[one]
    for name in ("seed", "h1", "h2", "strings"):
        strings_[name] = keys[name].to_numpy()[run[one]]
    order = np.argsort(halves[:, 0])
    bucket = ((halves[order, 0] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    parts = [part.tobytes() for part in np.split(strings_[order], cuts[1:])]
    packed = pd.DataFrame({"bucket": bucket[cuts].astype(np.int32), "packed": parts})
    packed = packed.assign(seed=0, h1=0, h2=0, strings=0, first=0, last=0)
    return pd.concat([out, packed[out.columns]])


def search(length: int, buckets: int):
    """Maps stretches sorted by hash to the repeats in them, one shard after the other."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        group: list[tuple] = []
        held = grown = 0
        for batch in batches:
            for row in batch[["seed", "h1", "h2", "strings", "copies", "wide", "raw"]].itertuples(index=False, name=None):
                size = len(row[-1])
                new = not group or group[-1][0] != row[0]
                if new or (row[5] and held + grown + size > SHARD - 8):
                    # Strings of one hash stay together, unless the hash is merged across shards anyway.
                    rows, held = rows + group, held + grown
                    group, grown = [], 0
                    if rows and held + WIDE + size > SHARD - 8:
                        yield _search_shard(rows, length, buckets)
                        rows, held = [], 0
                group.append(row)
                grown += size
        if rows or group:
            yield _search_shard(rows + group, length, buckets)
        Spans.release()

    return run


def merge(bucket: pd.DataFrame) -> pd.DataFrame:
    """Strings that lie in several shards, found by binary search in their merged order."""
    strings = np.concatenate([np.frombuffer(part, STRING) for part in bucket["packed"]])
    order = np.argsort(strings["w"], kind="stable")
    ranked = strings["w"][order]
    copies = np.concatenate([[0], np.cumsum(strings["copies"][order])])
    total = copies[np.searchsorted(ranked, strings["w"], "right")] - copies[np.searchsorted(ranked, strings["w"], "left")]
    found = strings[(total > 1) & (strings["copies"] == 1)]
    return pd.DataFrame({name: found[name] for name in ("seed", "h1", "h2", "strings", "first")} | {"last": found["first"]})


def _ranges(spans: pd.Series) -> tuple[list[list[int]], int]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def join_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unites overlapping and touching byte ranges of each document."""
    for batch in batches:
        united = [_ranges(spans) for spans in batch["spans"]]
        yield pd.DataFrame({"row": batch["row"], "removed": [[{"start": s, "end": e} for s, e in r] for r in united]})


def repeated_ranges(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row`` and ``removed``, its repeated byte ranges, for all texts that have any.

    ``texts`` has a unique long ``row`` and the bytes ``raw``.
    """
    key = ["seed", "h1", "h2", "strings"]
    every = stored(texts.select("row", "raw").mapInPandas(stretches(length), STRETCHES), "repeats-stretches")
    again = every.groupBy("seed").agg(F.sum("seeds").alias("n")).filter("n > 1").select("seed")
    shared = stored(every.drop("seeds").join(again, "seed"), "repeats-shared")

    kinds = shared.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("at"))
    size = F.col("strings") + (length - 1)
    weights = kinds.groupBy("seed").agg(F.ceil(F.sum(size) / WIDE).cast("int").alias("shards"))
    dealt = kinds.join(weights, "seed").select(
        *key, "copies", F.col("at.row").alias("row"), F.col("at.start").alias("start"),
        (F.col("shards") > 1).alias("wide"), F.pmod("h1", "shards").alias("shard"))
    dealt = stored(dealt, "repeats-dealt")
    # As many buckets as shards that need merging, so that a bucket holds about as much as a shard.
    buckets = max(1, dealt.filter("wide").select("seed", "shard").distinct().count())
    bytes_ = texts.join(dealt, "row").select(*key, "copies", "wide", "shard", F.substring("raw", F.col("start") + 1, size).alias("raw"))
    sharded = bytes_.repartition("seed", "shard").sortWithinPartitions("seed", "shard")
    found = stored(sharded.mapInPandas(search(length, buckets), FOUND), "repeats-found")

    inside = found.filter("bucket < 0").drop("bucket", "packed")
    across = found.filter("bucket >= 0").groupBy("bucket").applyInPandas(merge, f"{KEY}, first int, last int")
    strings = inside.unionByName(across).select(*key, "first", "last")
    spans = shared.join(strings, key).select(
        "row", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end")).alias("span"))
    lists = spans.groupBy("row").agg(F.collect_list("span").alias("spans"))
    return lists.mapInPandas(join_ranges, "row long, removed array<struct<start:int,end:int>>")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``removed``, the repeated byte ranges, and ``kept``, the bytes that are left."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Rows may share an id or have none, so they get keys of their own, stored first.
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "repeats-rows").withColumn("raw", raw)
    ranges = repeated_ranges(rows, length)
    cut = rows.join(ranges.withColumnRenamed("removed", "_removed"), "row", "left")
    removed = F.coalesce("_removed", F.array().cast("array<struct<start:int,end:int>>"))
    begins = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["end"]))
    ends = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.length("raw")))
    pieces = F.transform(
        F.arrays_zip(begins.alias("b"), ends.alias("e")),
        lambda p: F.substring(F.col("raw"), p["b"] + 1, p["e"] - p["b"]).cast("string"),
    )
    kept = F.when(F.size("removed") == 0, F.col("raw")).otherwise(F.array_join(pieces, "").cast("binary"))
    return cut.withColumn("removed", removed).withColumn("kept", kept).drop("row", "raw", "_removed")
