"""Mixing sources to target weights by repeating whole documents.

Sizes are summed per source, targets follow from the weights, and a source's
target over its size is its repetition rate.  A document is taken floor(rate)
times, plus once more with a probability of the rate's fraction, drawn from a
hash of its id.

A null text has size 0, and a null source is a source of its own, ordered
last.  Repeated rows are documents of their own with the same draw.  A source
without words has target and rate 0; so has every source of an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored, words

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2.0
#: Seeds tried per source; the one whose draws come nearest to the target is used.
SEEDS = 64


def targets(sizes: dict, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> dict:
    """Words to take per source, for ``sizes`` of words per source in order.

    ``share`` of all words is dealt out by weight.  No source gets over
    ``most`` times its size; what is over goes to the others by weight.
    """
    weight = {source: weights[i % len(weights)] for i, source in enumerate(sizes)}
    left, open_, out = share * sum(sizes.values()), dict(sizes), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            out |= {s: unit * weight[s] for s in open_}
            break
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            del open_[s]
    return {s: float(out[s]) for s in sizes}


def draw(seed, doc_id: str = "doc_id"):
    """A number in [0, 1) that depends on the seed and the document's id alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), seed, F.col(f"`{doc_id}`")), F.lit(1 << 40)) / float(1 << 40)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def _of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with what ``sources`` says of their source."""
    sources = F.broadcast(sources.withColumnRenamed("source", "its_source"))
    return rows.join(sources, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")


def _copies(seed: Column) -> Column:
    """How often a document is taken at its source's ``rate``."""
    whole = F.floor("rate")
    return (whole + F.when(draw(seed) < F.col("rate") - whole, 1).otherwise(0)).cast("long")


def plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """``source_size``, ``target``, ``rate`` and ``seed`` of every source.

    The table of sources is small (one row per source) and passes through the
    driver; documents are only read, twice over their sizes.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = {r["source"]: r["size"] for r in rows}
    goal = targets(sizes, weights, share, most)
    rates = [(s, n, goal[s], goal[s] / n if n else 0.0) for s, n in sizes.items()]
    sources = sized.sparkSession.createDataFrame(rates, "source string, source_size long, target double, rate double")
    taken = _of_source(sized, sources).groupBy("source", "source_size", "target", "rate").agg(
        F.array(*[F.sum(F.col("size") * _copies(F.lit(s))) for s in range(SEEDS)]).alias("taken"))
    misses = F.transform("taken", lambda x, i: F.struct(F.abs(x - F.col("target")).alias("miss"), i.alias("seed")))
    return taken.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """``doc_id`` and ``source`` with ``size``, ``source_size``, ``target``, and ``copies`` to take."""
    sized = stored(_sized(docs), "mix-sizes")
    seeded = _of_source(sized, plan(sized, weights, share, most))
    return seeded.select("doc_id", "source", "size", "source_size", "target", _copies(F.col("seed")).alias("copies"))


def repeated(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    seeded = _of_source(docs, plan(stored(_sized(docs), "mix-sizes"), weights, share, most))
    taken = seeded.withColumn("copies", _copies(F.col("seed"))).filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select(*docs.columns)
