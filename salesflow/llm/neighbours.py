"""Approximate nearest neighbours by inner product, over one pruned graph per shard.

A further component makes all vectors of a shard equally long, so that the
largest inner product is the smallest distance.  Greedy searches through the
graph built so far propose neighbours for every vector; pruning keeps those that
are not much nearer to another neighbour.  A search walks each shard's graph
with a beam, and the shards' results are merged.

Shards hold vectors of similar length, as one very long vector would hide the
distances between the others.  They lie in files of the shared folder, like the
blocks of queries; a task opens its shard once and takes the blocks through it.

Vectors that are null, zero, or hold a null or non-finite component take no
part, nor do rows without an id.  Equal vectors are one node, so any number of
copies costs one search.  Repeated rows count once; an id with different vectors
stands for each of them.  Empty tables give no rows.  Other columns are ignored.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.common import file_system, stored
from salesflow.session import new_run_dir

SHARD, BLOCK = 8192, 512
#: Queries of one file, and files that a task takes through a shard.
ASKED, FILES = 2048, 8
#: Tasks of a search at most; beyond that each takes several shards in turn.
TASKS = 50_000
#: Neighbours that pruning keeps of a node, and beams for building and for queries.
DEGREE, BUILD_BEAM, BEAM, RELAX = 24, 32, 80, 1.2
#: Nodes of a beam that a step follows at once.
FOLLOWED = 4


def beam_search(graph: np.ndarray, points: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` points of largest inner product found for every query, largest first; -1 where there are fewer."""
    ids = np.full((len(queries), beam), -1)
    worth = np.full((len(queries), beam), -np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    ids[:, 0], worth[:, 0], open_[:, 0] = 0, queries @ points[0], True
    # The column of the step in which a query met a node; the last one stands for no node.
    met = np.full((len(queries), len(points) + 1), -1, np.int32)
    met[:, [0, -1]] = 0
    width = FOLLOWED * graph.shape[1]
    column = np.arange(width, dtype=np.int32)
    while len(live := np.flatnonzero(open_.any(1))):
        row = live[:, None]
        pick = np.argsort(np.where(open_[live], -worth[live], np.inf), 1)[:, :FOLLOWED]
        follow = np.where(open_[row, pick], ids[row, pick], -1)
        open_[row, pick] = False
        near = np.where(follow[..., None] < 0, -1, graph[follow]).reshape(len(live), width)
        column = column + width
        fresh = met[row, near] < 0
        near = np.where(fresh, near, -1)
        met[row, near] = column
        fresh &= met[row, near] == column  # one of several ways to the same node
        at, where = np.nonzero(fresh)
        found = np.full(near.shape, -np.inf, np.float32)
        found[at, where] = np.einsum("nd,nd->n", points[near[at, where]], queries[live[at]])
        every = np.concatenate([worth[live], found], 1)
        order = np.argsort(-every, 1)[:, :beam]
        worth[live] = np.take_along_axis(every, order, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], 1), order, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], 1), order, 1)
    return np.where(np.isfinite(worth), ids, -1)


def prune(points: np.ndarray, nodes: np.ndarray, offered: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of the offered neighbours per node: the nearest, without those that a kept one is much nearer to."""
    kept = np.full((len(nodes), degree), -1)
    square = float(points[0] @ points[0])
    for start in range(0, len(nodes), BLOCK):
        part = slice(start, start + BLOCK)
        some, rows = offered[part], np.arange(len(nodes[part]))
        there = points[some]
        between = square - there @ there.transpose(0, 2, 1)
        far = square - (there @ points[nodes[part]][:, :, None])[..., 0]
        far[(some < 0) | (some == nodes[part][:, None])] = np.inf
        for k in range(degree):
            pick = np.argmin(far, 1)
            left = np.isfinite(far[rows, pick])
            if not left.any():
                break
            kept[part][:, k] = np.where(left, some[rows, pick], -1)
            far[left[:, None] & (RELAX**2 * between[rows, pick] <= far)] = np.inf
            far[rows, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Up to twice ``degree`` neighbours of every point, for points of equal length; searches start from point 0.

    Points join in blocks.  A search through the graph so far, and the block
    itself, propose neighbours.  These learn of the new points in turn, and are
    pruned when they have no room left.
    """
    n, room = len(points), 2 * degree
    order = np.concatenate([[0], 1 + np.random.default_rng(n).permutation(n - 1)])
    graph = np.full((n, room), -1)
    for start in range(0, n, BLOCK):
        batch = order[start:start + BLOCK]
        offered = batch[np.argsort(-(points[batch] @ points[batch].T), 1)[:, :beam]]
        if start:
            offered = np.concatenate([offered, beam_search(graph, points, points[batch], beam)], 1)
        new = prune(points, batch, offered, degree)
        graph[batch, :degree] = new
        source, target = np.repeat(batch, degree)[new.ravel() >= 0], new[new >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(first, count)
        heard = np.full((len(nodes), room), -1)
        heard[np.searchsorted(nodes, target[nth < room]), nth[nth < room]] = source[nth < room]
        both = -np.sort(-np.concatenate([graph[nodes], heard], 1), 1)
        full = both[:, room] >= 0
        graph[nodes[~full]] = both[~full, :room]
        graph[nodes[full]] = -1
        graph[nodes[full], :degree] = prune(points, nodes[full], both[full], degree)
    return graph


def save(folder: str, **arrays: np.ndarray) -> str:
    """Writes arrays to a new file; a repeated task writes another."""
    store, path = file_system(folder)
    store.create_dir(path)
    name, raw = f"{uuid.uuid4().hex}.npz", io.BytesIO()
    np.savez(raw, **arrays)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(raw.getvalue())
    return name


def opened(folder: str, name: str) -> dict[str, np.ndarray]:
    store, path = file_system(folder)
    with store.open_input_file(f"{path}/{name}") as source, np.load(io.BytesIO(source.read())) as arrays:
        return dict(arrays)


def index_shard(folder: str, copies: int):
    """Writes one shard: distinct vectors, their smallest ids, and the graph."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32)
        distinct, place = np.unique(vectors, axis=0, return_inverse=True)
        once = ~pd.DataFrame({"id": rows["vec_id"], "place": place.ravel()}).duplicated().to_numpy()
        who, place = rows["vec_id"].to_numpy()[once], place.ravel()[once]
        nth = pd.Series(place).groupby(place).cumcount().to_numpy()
        ids = np.full((len(distinct), min(copies, int(nth.max()) + 1)), -1, np.int64)
        ids[place[nth < copies], nth[nth < copies]] = who[nth < copies]
        there = np.arange(ids.shape[1]) < np.bincount(place)[:, None]
        name = save(folder, vectors=distinct, ids=ids, there=there, graph=build_graph(_level(distinct)).astype(np.int32))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "file": [name]})

    return run


def _level(vectors: np.ndarray) -> np.ndarray:
    square = (vectors.astype(np.float64) ** 2).sum(1)
    return np.concatenate([vectors, np.sqrt(square.max() - square)[:, None]], 1).astype(np.float32)


def write_queries(folder: str):
    """Writes queries in files of up to ``ASKED``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ASKED):
                part = batch.iloc[start:start + ASKED]
                yield pd.DataFrame({"asked": [save(folder, ids=part["vec_id"].to_numpy(), vectors=np.stack(part["embedding"].to_numpy()))]})

    return run


def search_shards(folder: str, k: int):
    """The ``k`` nearest of a shard to every query of a file, for rows of both names, sorted by shard."""

    def search(shard: dict, level: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> pd.DataFrame:
        vectors, ids = shard["vectors"], shard["ids"]
        found = beam_search(shard["graph"], level, np.pad(queries, ((0, 0), (0, 1))), max(BEAM, 4 * k))
        exact = np.einsum("qd,qrd->qr", queries.astype(np.float64), vectors[found].astype(np.float64))
        who = ids[found].reshape(len(queries), -1)
        there = (shard["there"][found] & (found >= 0)[..., None]).reshape(who.shape) & (who != query_ids[:, None])
        score = np.where(there, np.repeat(exact, ids.shape[1], 1), -np.inf)
        order = np.lexsort((who, -score))[:, :k]
        out = pd.DataFrame({
            "query_id": np.repeat(query_ids, order.shape[1]),
            "vec_id": np.take_along_axis(who, order, 1).ravel(), "score": np.take_along_axis(score, order, 1).ravel()})
        return out[np.isfinite(out["score"])]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = shard = level = None
        for batch in batches:
            for file, asked in zip(batch["file"], batch["asked"]):
                if file != name:
                    name, shard = file, opened(folder, file)
                    level = _level(shard["vectors"])
                queries = opened(folder, asked)
                for start in range(0, len(queries["ids"]), BLOCK):
                    part = slice(start, start + BLOCK)
                    yield search(shard, level, queries["ids"][part], queries["vectors"][part].astype(np.float32))

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for every query."""

    def sound(rows: DataFrame) -> DataFrame:
        value = F.col("embedding")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0))

    folder = new_run_dir(vectors.sparkSession, "neighbours")
    # Lengths within a factor of two share shards; floats have fewer than 300 such ranges.
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = sound(vectors).withColumn("span", F.coalesce(F.round(F.log2(square) / 2).cast("int"), F.lit(0)))
    shards = {r["span"]: r["count"] // SHARD + 1 for r in rows.groupBy("span").count().collect()}
    parts = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])[F.col("span")] if shards else F.lit(1)
    dealt = rows.withColumn("shard", F.struct("span", F.pmod(F.xxhash64("vec_id"), parts).alias("part")))
    # A stated number of partitions keeps small shards in tasks of their own.
    index = stored(dealt.repartition(2 * sum(shards.values()) + 1, "shard").groupBy("shard").applyInPandas(
        index_shard(folder, k + 1), "shard struct<span: int, part: long>, file string"), "neighbours-index")
    asked = sound(queries).distinct()
    blocks = stored(asked.mapInPandas(write_queries(folder), "asked string"), "neighbours-queries")
    # Every file of queries meets every shard; only their names are paired.  As names are
    # small, Spark would put them all in a few tasks without a stated number of partitions.
    turns = blocks.count() // FILES + 1
    pairs = index.select("file").crossJoin(blocks.withColumn("turn", F.pmod(F.xxhash64("asked"), F.lit(turns))))
    pairs = pairs.repartition(min(4 * sum(shards.values()) * turns + 1, TASKS), "file", "turn").sortWithinPartitions("file").select("file", "asked")
    found = pairs.mapInPandas(search_shards(folder, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
