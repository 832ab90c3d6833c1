"""Joins and indexing that hold up when one key carries a large share of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import new_run_dir

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row number within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1

def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def dense_index(
    df: DataFrame,
    order_by: list[str],
    name: str = "idx",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a gap-free 0-based position in ascending ``order_by`` order.

    NULL sorts first and strings compare as bytes.  A global ``row_number``
    would pull every row into one task; instead rows are range-partitioned,
    numbered within each partition, and shifted by the row counts of the
    partitions before them (a table with one row per partition).  An input
    ordinal breaks ties, so many rows with one key still spread over several
    partitions, and rows with equal keys take consecutive positions.

    The numbered rows are written to the shared folder once.  Positions and
    offsets both come from that copy: planned separately, the two could sample
    different range boundaries.
    """
    parts = num_partitions or max(_parallelism(df), 1)
    tie = "__dense_tie"
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(tie).asc()]
    numbered = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__dense_pos", F.monotonically_increasing_id())
        .withColumn("__dense_part", F.shiftright("__dense_pos", _ROW_BITS))
    )
    path = new_run_dir(df.sparkSession, "dense-index")
    numbered.write.parquet(path)
    numbered = df.sparkSession.read.schema(numbered.schema).parquet(path)
    offsets = (
        numbered.groupBy("__dense_part")
        .agg(F.count(F.lit(1)).alias("__dense_n"))
        .withColumn(
            "__dense_offset",
            F.coalesce(
                F.sum("__dense_n").over(
                    Window.orderBy("__dense_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("__dense_part", "__dense_offset")
    )
    # One row per partition: a size known in advance, safe to broadcast.
    return (
        numbered.join(F.broadcast(offsets), "__dense_part")
        .withColumn(name, F.col("__dense_offset") + F.col("__dense_pos").bitwiseAND(F.lit(_ROW_MASK)))
        .drop(tie, "__dense_pos", "__dense_part", "__dense_offset")
    )


def sample_dimension(
    rows: DataFrame,
    pick: Column,
    dim: DataFrame,
    order_by: list[str],
    keep_index: str | None = None,
) -> DataFrame:
    """Join each row to the dimension row at index ``floor(pick * count)``.

    ``pick`` is a uniform draw in [0, 1), so this samples the dimension with
    replacement.  The count is one number computed before the join.  Rows of an
    empty dimension join nothing.  Dimension rows with equal ``order_by`` are put
    in order by their other columns, so that neither their order nor their
    partitions matter.
    """
    indexed = dense_index(dim, [*order_by, *[c for c in dim.columns if c not in order_by]], name="__pick_idx")
    n = dim.count()
    picked = rows.withColumn("__pick_idx", F.floor(pick * F.lit(n)).cast("long"))
    joined = picked.join(indexed, "__pick_idx", "inner")
    return joined.withColumnRenamed("__pick_idx", keep_index) if keep_index else joined.drop("__pick_idx")


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left equi-join of facts (batch or stream) to a static dimension.

    NULL keys never match and duplicate dimension rows multiply the fact row.
    Spark picks the join by the dimension's bytes.  Where it shuffles, adaptive
    execution splits the partition of a hot key by its size, so the tasks for
    such a key grow in number with its rows.
    """
    joined = facts.alias("__f").join(dim.alias("__d"), F.col(f"__f.{fact_key}") == F.col(f"__d.{dim_key}"), "left")
    return joined.select("__f.*", *[F.col(f"__d.{c}") for c in dim.columns])


def spread_for_fan_out(df: DataFrame, n: int, rows_per_partition: int = 2_000_000) -> DataFrame:
    """Spread rows so that each task will produce about ``rows_per_partition`` rows after an ``n``-fold fan-out.

    A scan split that is fine for the input would otherwise grow ``n``-fold
    inside one task, and downstream sorts would spill.
    """
    rows = df.count()
    target = max(_parallelism(df) * 2, -(-rows * n // rows_per_partition))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def fan_out(df: DataFrame, n: int, copy_col: str = "copy", rows_per_partition: int = 2_000_000) -> DataFrame:
    """Repeat every row ``n`` times with a copy number 0..n-1.

    A generator rather than a cross join: nothing is broadcast and nothing
    multiplied is shuffled; the input is spread first (``spread_for_fan_out``).
    """
    spread = spread_for_fan_out(df, n, rows_per_partition)
    return spread.withColumn(copy_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
