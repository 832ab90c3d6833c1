"""Classes of near-duplicate texts by weighted MinHash, bands and exact checks.

Texts are multisets of five-word runs.  Two are near duplicates if their
weighted Jaccard similarity is 0.8 or more, and a class is all that such links
connect.

Exact copies are joined first, by digest.  The others meet in buckets: groups of
texts that agree in all registers of one band.  Every text is compared with one
member of each of its buckets; only between texts that this leaves in different
classes are further pairs compared: all of a small bucket, and for texts of
large buckets those that share one of their rarest runs, as similar texts must.
No bucket is gathered into one task.

A text without words, null included, is a class of its own.  Repeated rows are
exact copies.  Ids must be unique otherwise and not null: where they are not,
give rows keys of their own first.  Other columns are ignored; an empty table
gives no classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.bagminhash import SIZE, mix, numbered, shingles, signatures
from salesflow.llm.common import stored
from salesflow.operators.graph import components

SIMILARITY = 0.8
BAND = 5
#: Texts of a bucket up to which all pairs of different classes are compared.
SMALL = 32
#: Bits of a hash that choose one of the counters by which items are ranked, and bits within a block of counters.
SLOT_BITS, BLOCK_BITS = 20, 16


def _fold(registers: np.ndarray) -> np.ndarray:
    out = np.zeros(registers.shape[:-1], np.uint64)
    for k in range(registers.shape[-1]):
        out = mix(out * np.uint64(31) + registers[..., k])
    return out.view(np.int64)


def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bands of every text that has words."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.iloc[start:start + 256]
            bags = [shingles(raw) for raw in part["raw"]]
            full = np.array([len(bag) > 0 for bag in bags])
            if full.any():
                bags = [bag for bag in bags if len(bag)]
                registers = signatures(bags).reshape(len(bags), SIZE // BAND, BAND)
                yield pd.DataFrame({
                    "id": part["id"].to_numpy()[full], "n": [len(bag) for bag in bags],
                    "bands": list(_fold(registers)),
                })


def bags_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "bag": [numbered(shingles(raw)).view(np.int64) for raw in batch["raw"]]})


def _checked(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose multisets overlap enough, exactly measured."""
    one = bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a"))
    two = bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b"))
    both = F.size(F.array_intersect("bag_a", "bag_b"))
    joined = pairs.join(one, "a").join(two, "b")
    return joined.filter(both >= similarity * (F.size("bag_a") + F.size("bag_b") - both)).select("a", "b")


def _to_pivots(members: DataFrame) -> DataFrame:
    """Each member of a bucket with one that a hash picks there."""
    pick = F.struct(F.xxhash64("bucket", "id").alias("h"), "id", "n")
    pivots = members.groupBy("bucket").agg(F.min(pick).alias("pivot"), F.count("*").alias("size")).filter("size > 1")
    return members.join(pivots, "bucket").select("id", "n", F.col("pivot.id").alias("other"), F.col("pivot.n").alias("other_n"))


def _pairs(found: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs whose sizes allow the similarity."""
    near = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n")
    return found.filter(near & (F.col("id") != F.col("other"))).select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _slots(items: np.ndarray) -> np.ndarray:
    return (items.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many items of a task fall into each counter: the counters in use, packed by block."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for bag in batch["bag"]:
            np.add.at(counts, _slots(bag), 1)
    used = np.flatnonzero(counts)
    if len(used):
        block = used >> BLOCK_BITS
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        pairs = np.split(np.stack([used & ((1 << BLOCK_BITS) - 1), counts[used]], 1), cuts[1:])
        yield pd.DataFrame({"block": block[cuts], "counts": [part.tobytes() for part in pairs]})


def add_slots(parts: pd.DataFrame) -> pd.DataFrame:
    """One block of counters, summed over the tasks."""
    counts = np.zeros(1 << BLOCK_BITS, np.int64)
    for part in parts["counts"]:
        slot, texts = np.frombuffer(part, np.int64).reshape(-1, 2).T
        counts[slot] += texts
    return pd.DataFrame({"block": [parts["block"].iloc[0]], "counts": [counts.tobytes()]})


def rarest(counts: np.ndarray, similarity: float):
    """Maps bags to the items among which similar texts share one, with their places."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for id_, bag in zip(batch["id"], batch["bag"]):
                texts = counts[_slots(bag)]
                early = np.lexsort((bag, texts))[: int((1 - similarity) * len(bag) + 1e-6) + 1]
                place = np.flatnonzero(texts[early] > 1)  # what no other text has needs no row
                found.append((np.full(len(place), id_), np.full(len(place), len(bag)), bag[early[place]], place))
            if found:
                yield pd.DataFrame(dict(zip(("id", "n", "item", "place"), map(np.concatenate, zip(*found)))))

    return run


def _rare_items(texts: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``n``, ``item`` and ``place`` of the items among which similar texts share one.

    All texts rank their items alike, rarest first.  A text of ``n`` items has
    ``similarity * n`` of them at least in common with a similar one, so the
    first item in common comes early.  How rare an item is comes from a fixed
    number of counters, each shared by all items whose hashes begin alike: that
    changes the order, never the result.  ``texts`` has ``id`` and ``bag``.
    """
    counts = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.int64)
    schema = "block long, counts binary"
    for row in texts.mapInPandas(count_slots, schema).groupBy("block").applyInPandas(add_slots, schema).collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    return texts.select("id", "bag").mapInPandas(rarest(counts, similarity), "id long, n int, item long, place int")


def _to_rare_pivots(rare: DataFrame) -> DataFrame:
    """Each text with two that hashes pick among those that share a rare item, if their classes differ."""
    pick = F.struct(F.xxhash64("item", "id").alias("h"), F.col("id").alias("other"), F.col("n").alias("other_n"), F.col("class").alias("other_class"))
    # An item that one class alone has needs no comparison.
    pivots = rare.groupBy("item").agg(F.array(F.min(pick), F.max(pick)).alias("pivots"), F.min("class").alias("low"), F.max("class").alias("high"))
    pivots = pivots.filter("low <> high").drop("low", "high")
    return rare.join(pivots, "item").select("id", "n", "class", F.inline("pivots")).filter("class <> other_class").select("id", "n", "other", "other_n")


def _sharing_rare_items(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that share a rare item and have enough items after it to be similar."""
    share = similarity / (1 + similarity)
    # With a text that is no smaller, the first item in common comes earlier still.
    smaller = rare.filter(F.col("place") <= (1 - 2 * share) * F.col("n") + 1e-6).select(
        F.col("item").alias("same"), *[F.col(c).alias(f"other{s}") for c, s in (("id", ""), ("n", "_n"), ("class", "_class"), ("place", "_place"))])
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    fits = (F.col("other_n") <= F.col("n")) & (left + 1e-6 >= share * (F.col("n") + F.col("other_n")))
    return rare.join(smaller, (F.col("item") == F.col("same")) & (F.col("class") != F.col("other_class")) & fits).select("id", "n", "other", "other_n")


def _placed(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` with the ``class`` that the links so far put them in."""
    classes = components(links).select(F.col("node").alias("id"), F.col("component").alias("class"))
    return texts.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``text_id`` (the least id with the same text) and ``class_id`` (the least id of its class)."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.md5(text)).alias("digest"))
    least = rows.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    rows = stored(rows.join(least, "digest", "left").select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id")), "near-texts")
    texts = docs.select(F.col("doc_id").alias("id"), text.cast("binary").alias("raw"))

    signed = texts.mapInPandas(sign, "id long, n int, bands array<long>")
    firsts = rows.filter("doc_id = text_id").select(F.col("doc_id").alias("id")).distinct()
    signed = stored(signed.join(firsts, "id", "left_semi").dropDuplicates(["id"]), "near-signatures")
    members = signed.select("id", "n", F.posexplode("bands").alias("band", "key")).select("id", "n", F.xxhash64("band", "key").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1").select("bucket")
    members = stored(members.join(shared, "bucket").select("id", "n", "bucket"), "near-buckets")
    wanted = members.select("id").distinct()
    bags = stored(texts.join(wanted, "id").dropDuplicates(["id"]).mapInPandas(bags_of, "id long, bag array<long>"), "near-bags")

    tried = stored(_pairs(_to_pivots(members), similarity), "near-pairs")
    links = stored(_checked(tried, bags, similarity), "near-links")
    placed = _placed(members, links)
    spread = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
    open_ = stored(placed.join(spread.filter("low <> high").select("bucket", "size"), "bucket"), "near-open")
    small = open_.filter(F.col("size") <= SMALL)
    other = small.select("bucket", *[F.col(c).alias(f"other{s}") for c, s in (("id", ""), ("n", "_n"), ("class", "_class"))])
    more = small.join(other, "bucket").filter("class < other_class").select("id", "n", "other", "other_n")
    large = open_.filter(F.col("size") > SMALL).select("id", "n", "class").distinct()
    rare = stored(_rare_items(bags.join(large, "id", "left_semi"), similarity).join(large.select("id", "class"), "id"), "near-rare")
    more = _pairs(more.unionByName(_to_rare_pivots(rare)), similarity).join(tried, ["a", "b"], "left_anti")
    links = stored(links.unionByName(_checked(more, bags, similarity)), "near-links")
    if not rare.isEmpty():
        rest = _pairs(_sharing_rare_items(_placed(rare.drop("class"), links), similarity), similarity)
        links = links.unionByName(_checked(rest, bags, similarity))
    classes = components(links).select(F.col("node").alias("text_id"), F.col("component").alias("class_id"))
    return rows.join(classes, "text_id", "left").select("doc_id", "text_id", F.coalesce("class_id", "text_id").alias("class_id"))
