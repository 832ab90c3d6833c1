"""Whitened principal components of embeddings.

Entries are first put on a grid, as whole numbers of ``1 / STEPS``.  Counts and
sums are then exact, so the result does not depend on how Spark deals the rows.
Components are fitted on the distinct vectors:

1. every task centres its vectors and reduces them, block by block, to one
   triangular matrix (QR), and these are merged sixteen at a time;
2. the last triangle, as small as the number of dimensions squared, is made
   bidiagonal; ``bidiagonal`` finds its singular values and directions;
3. every vector is projected on the directions, each divided by its deviation.

No covariance matrix is formed, which would lose half of the digits.

Vectors that are null, empty, or hold a null, infinite or not-a-number entry, or
one beyond ``WIDEST`` steps, are left out; so are vectors of another length than
most.  Components without variance are not returned: none for fewer than two
distinct vectors or an empty table.  Repeated rows and rows without an id are
returned as often as they occur.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.bidiagonal import principal_directions
from salesflow.llm.common import stored

STEPS, WIDEST = 256, float(1 << 31)
#: Vectors reduced at once, and triangles merged in one task.
BLOCK, MERGED = 4096, 16


def on_grid(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id`` and ``x``, the usable vectors as whole numbers of steps."""
    scaled = F.transform("embedding", lambda c: c.cast("double") * steps)
    usable = F.forall("scaled", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < WIDEST))
    rows = vectors.select("vec_id", scaled.alias("scaled")).filter((F.size("scaled") > 0) & usable)
    rows = stored(rows.select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("x")), "whitening-grid")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size("x") == (sizes["size"] if sizes else 0))


def triangles(centre: np.ndarray):
    """Maps vectors to one triangular matrix per task, with the task's number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((0, len(centre)))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = np.stack(batch["x"].iloc[start:start + BLOCK].to_numpy()) - centre
                held = np.linalg.qr(np.concatenate([held, rows]), mode="r")
        if len(held):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "triangle": [held.tobytes()]})

    return run


def merge_triangles(dimensions: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        stack = np.concatenate([np.frombuffer(t).reshape(-1, dimensions) for t in group.sort_values("part")["triangle"]])
        return pd.DataFrame({"part": [group["part"].iloc[0] // MERGED], "triangle": [np.linalg.qr(stack, mode="r").tobytes()]})

    return run


def triangle_of(fit: DataFrame, centre: np.ndarray) -> np.ndarray:
    """One square matrix R with R'R equal to the scatter matrix of ``fit`` around ``centre``."""
    schema, dimensions = "part long, triangle binary", len(centre)
    parts = stored(fit.select("x").mapInPandas(triangles(centre), schema), "whitening-triangles")
    last = parts.agg(F.max("part")).first()[0]
    while last:
        parts = parts.groupBy(F.expr(f"part DIV {MERGED}")).applyInPandas(merge_triangles(dimensions), schema)
        last //= MERGED
    found = np.frombuffer(parts.first()["triangle"]).reshape(-1, dimensions)
    return np.concatenate([found, np.zeros((dimensions - len(found), dimensions))])


def projection(n: int, sums: list[int], directions: np.ndarray):
    """Maps vectors to ``whitened`` and ``deviation``, their squared distance from the centre times n squared."""
    centre = np.array(sums) / n

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                # Numbers that outgrow 64 bits are computed by Python, slower but as exact.
                fits = len(sums) * (2.0 * n * np.abs(x).max() + max(map(abs, sums))) ** 2 < 2**62
                apart = x.astype(np.int64 if fits else object) * n - np.array(sums, np.int64 if fits else object)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"], "deviation": [str(d) for d in (apart * apart).sum(1)],
                    "whitened": list((x - centre) @ directions.T),
                })

    return run


def whiten(vectors: DataFrame, components: int = 4, steps: int = STEPS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``whitened`` is the vector's place on the component in standard deviations,
    ``n`` the number of distinct vectors, ``deviation`` the exact squared
    distance from their centre times n squared, in steps, ``explained`` the
    component's share of all variance, and ``identity_error`` the largest
    difference between the covariance of the whitened distinct vectors and the
    identity.
    """
    rows = on_grid(vectors, steps)
    fit = stored(rows.select("x").distinct(), "whitening-fit")
    n = fit.count()
    by_dimension = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"))
    sums = [int(row["sum"]) for row in by_dimension.orderBy("at").collect()]
    variances, directions, total = np.zeros(0), np.zeros((0, len(sums))), 1.0
    if n:
        triangle = triangle_of(fit, np.array(sums) / n)
        variances, directions = principal_directions(triangle / np.sqrt(n), components)
        total = (triangle**2).sum() / n
    scaled = directions / np.sqrt(variances)[:, None]
    schema = "vec_id long, deviation string, whitened array<double>"
    if not len(variances):
        placed, worst = rows.select("vec_id").limit(0).selectExpr("vec_id", "'0' AS deviation", "array(0D) AS whitened"), 0.0
    else:
        placed = rows.mapInPandas(projection(n, sums, scaled), schema)
        fitted = fit.selectExpr("0L AS vec_id", "x").mapInPandas(projection(n, sums, scaled), schema)
        products = [F.sum(F.col("whitened")[i] * F.col("whitened")[j]) / n - int(i == j) for i in range(len(variances)) for j in range(i + 1)]
        worst = fitted.agg(F.greatest(*[F.abs(p) for p in products], F.lit(0.0))).first()[0]
    shares = F.array(*[F.lit(float(v / total)) for v in variances]) if len(variances) else F.array(F.lit(0.0))
    return placed.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(worst)).alias("identity_error"))
