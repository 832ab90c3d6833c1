"""Column profiles and drift statistics as grouped aggregations.

Columns are unpivoted into a long form (one row per value, with the column's
name), so one aggregation profiles many columns, windows and slices at once
instead of one scan each.  Drift compares two "windows" of the same group:
consecutive calendar windows, or a previous and a current snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import stored


def unpivot_values(df: DataFrame, numeric: list[str], categorical: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, profiled column): ``column_name``, ``sval`` (text) and ``dval`` (number).

    ``dval`` is NULL for categorical columns; ``sval`` is the exact text of
    the value, so distinct counts are exact for every type.
    """
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("sval"), F.col(c).cast("double").alias("dval"))
        for c in numeric
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("sval"), F.lit(None).cast("double").alias("dval"))
        for c in categorical
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def profile_long(long: DataFrame, keys: list[str], exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """Row, NULL and distinct counts plus min, max, mean and sample stddev per group and column."""
    distinct = F.count_distinct("sval") if exact_distinct else F.approx_count_distinct("sval", rsd)
    return long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("sval").isNull()).alias("null_count"),
        distinct.cast("long").alias("distinct_count"),
        F.min("dval").alias("min"),
        F.max("dval").alias("max"),
        F.avg("dval").alias("mean"),
        F.stddev_samp("dval").alias("stddev"),
    )


def profile_counts(counts: DataFrame, keys: list[str], exact_distinct: bool = True, rsd: float = 0.01) -> DataFrame:
    """The same profile from counted values: ``profile_long``'s columns with ``n`` rows behind each row.

    The variance comes from exact decimal sums (values are rounded to four
    places), so equal values have a deviation of exactly 0.  Sums beyond 38
    digits fall back to floating point.
    """
    n, value = F.col("n").cast("decimal(20,0)"), F.col("dval").cast("decimal(18,4)")
    distinct = F.count_distinct("sval") if exact_distinct else F.approx_count_distinct("sval", rsd)
    sums = counts.groupBy(*keys, "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("sval").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        distinct.cast("long").alias("distinct_count"),
        F.min("dval").alias("min"),
        F.max("dval").alias("max"),
        F.sum(F.when(F.col("dval").isNotNull(), F.col("n"))).alias("__n"),
        F.sum(F.col("dval") * F.col("n")).alias("__float_sum"),
        F.sum(F.col("dval") * F.col("dval") * F.col("n")).alias("__float_squares"),
        F.try_sum(F.try_multiply(value, n)).alias("__sum"),
        F.try_sum(F.try_multiply(F.try_multiply(value, value), n)).alias("__squares"),
    )
    size = F.col("__n").cast("decimal(20,0)")
    exact = F.try_subtract(F.try_multiply(F.col("__squares"), size), F.try_multiply(F.col("__sum"), F.col("__sum"))).cast("double")
    rough = F.greatest(F.lit(0.0), F.col("__float_squares") * F.col("__n") - F.col("__float_sum") * F.col("__float_sum"))
    pairs = F.col("__n").cast("double") * (F.col("__n") - 1)
    return sums.select(
        *keys, "column_name", "row_count", "null_count", "distinct_count", "min", "max",
        (F.coalesce(F.col("__sum").cast("double"), F.col("__float_sum")) / F.col("__n")).alias("mean"),
        F.when(F.col("__n") > 1, F.sqrt(F.coalesce(exact, rough) / pairs)).alias("stddev"),
    )


def rows_behind(values: DataFrame) -> Column:
    """How many rows a value stands for: its ``n``, or 1 where values are not counted."""
    return F.col("n") if "n" in values.columns else F.lit(1).cast("long")


def _eq(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (slice keys are NULL for the overall slice)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def summary_drift(profile: DataFrame, keys: list[str], window: str, previous: Callable[[Column], Column]) -> DataFrame:
    """Change of count, NULL rate, distinct count and mean from the previous window.

    Only windows whose previous window has a row of the same group appear.
    """
    cur = profile.alias("cur")
    prev = profile.select(*keys, "column_name", window, "row_count", "null_count", "distinct_count", "mean").alias("prev")
    cond = _eq(cur, prev, keys + ["column_name"]) & (previous(F.col(f"cur.{window}")) == F.col(f"prev.{window}"))
    return cur.join(prev, cond, "inner").select(
        *[F.col(f"cur.{k}").alias(k) for k in keys],
        F.col(f"cur.{window}").alias(window),
        F.col("cur.column_name").alias("column_name"),
        (F.col("cur.row_count") - F.col("prev.row_count")).alias("count_delta"),
        (F.col("cur.null_count") / F.col("cur.row_count") - F.col("prev.null_count") / F.col("prev.row_count")).alias("null_rate_delta"),
        (F.col("cur.distinct_count") - F.col("prev.distinct_count")).alias("distinct_delta"),
        (F.col("cur.mean") - F.col("prev.mean")).alias("mean_delta"),
    )


def _pairs(stats: DataFrame, keys: list[str], window: str, previous: Callable[[Column], Column]) -> DataFrame:
    """Join each window's statistics to those of its previous window (inner)."""
    cur = stats.alias("c")
    prev = stats.alias("p")
    cond = _eq(cur, prev, keys) & (previous(F.col(f"c.{window}")) == F.col(f"p.{window}"))
    return cur.join(prev, cond, "inner")


BINS = 10
SHARE_FLOOR = 1e-6


def numeric_drift(
    values: DataFrame,
    keys: list[str],
    window: str,
    previous: Callable[[Column], Column],
    following: Callable[[Column], Column],
) -> DataFrame:
    """Kolmogorov-Smirnov, Wasserstein-1 and PSI between each window and the previous one.

    ``values`` has ``keys``, ``window``, a non-NULL double ``v`` and, if
    values are already counted, their number of rows ``n``.  Both
    windows are binned into 10 equal bins over their joint range; each value
    is binned twice (as the current window of one pair and the previous
    window of the next), counted per bin, and only the small histograms are
    compared.
    """
    values = values.select(*keys, window, "v", rows_behind(values).alias("__rows"))
    stats = values.groupBy(*keys, window).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("__rows").alias("n"))
    pairs = _pairs(stats, keys, window, previous).select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        F.col(f"c.{window}").alias("__pair"),
        F.least("c.lo", "p.lo").alias("__lo"),
        F.greatest("c.hi", "p.hi").alias("__hi"),
        F.col("c.n").alias("__n_cur"),
        F.col("p.n").alias("__n_prev"),
    ).withColumn("__step", (F.col("__hi") - F.col("__lo")) / F.lit(BINS))
    # Each value belongs to two pairs: as current of its own window, as previous of the next.
    roles = values.select(
        *keys, "v", "__rows",
        F.inline(F.array(
            F.struct(F.col(window).alias("__pair"), F.lit(0).alias("__role")),
            F.struct(following(F.col(window)).alias("__pair"), F.lit(1).alias("__role")),
        )),
    )
    placed = join_null_safe(roles, pairs.select(*keys, "__pair", "__lo", "__step"), keys + ["__pair"])
    bin_col = F.when(F.col("__step") == 0, F.lit(0)).otherwise(
        F.least(F.lit(BINS - 1), F.floor((F.col("v") - F.col("__lo")) / F.col("__step")).cast("int"))
    )
    hist = placed.groupBy(*keys, "__pair", bin_col.alias("__bin")).agg(
        *[F.sum(F.when(F.col("__role") == r, F.col("__rows")).otherwise(0)).alias(name) for r, name in ((0, "__c"), (1, "__d"))]
    )
    grid = pairs.withColumn("__bin", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))))
    full = join_null_safe(grid, hist, keys + ["__pair", "__bin"], "left").fillna(0, ["__c", "__d"])
    w = Window.partitionBy(*keys, "__pair").orderBy("__bin").rowsBetween(Window.unboundedPreceding, 0)
    p = F.col("__c") / F.col("__n_cur")
    q = F.col("__d") / F.col("__n_prev")
    cum = full.select(
        *keys, "__pair", "__step",
        p.alias("__p"), q.alias("__q"),
        (F.sum("__c").over(w) / F.col("__n_cur")).alias("__cum_p"),
        (F.sum("__d").over(w) / F.col("__n_prev")).alias("__cum_q"),
    )
    pf = F.greatest(F.col("__p"), F.lit(SHARE_FLOOR))
    qf = F.greatest(F.col("__q"), F.lit(SHARE_FLOOR))
    return cum.groupBy(*keys, F.col("__pair").alias(window)).agg(
        F.max(F.abs(F.col("__cum_p") - F.col("__cum_q"))).alias("ks"),
        (F.sum(F.abs(F.col("__cum_p") - F.col("__cum_q"))) * F.first("__step")).alias("wasserstein"),
        F.sum((pf - qf) * F.log(pf / qf)).alias("psi"),
    )


def categorical_drift(
    values: DataFrame,
    keys: list[str],
    window: str,
    previous: Callable[[Column], Column],
) -> DataFrame:
    """Pearson chi-square, total variation and Jensen-Shannon distance between consecutive windows.

    ``values`` has ``keys``, ``window``, a non-NULL text ``v`` and, if values
    are already counted, their number of rows ``n``.  Only
    frequency tables are joined, never the rows themselves.
    """
    counts = values.groupBy(*keys, window, "v").agg(F.sum(rows_behind(values)).alias("n"))
    totals = counts.groupBy(*keys, window).agg(F.sum("n").alias("total"))
    pairs = _pairs(totals, keys, window, previous).select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        F.col(f"c.{window}").alias("__pair"),
        F.col(f"p.{window}").alias("__prev"),
        F.col("c.total").alias("__n1"),
        F.col("p.total").alias("__n2"),
    )
    cur = counts.select(*keys, F.col(window).alias("__pair"), "v", F.col("n").alias("__c"))
    prev = counts.select(*keys, F.col(window).alias("__prev"), "v", F.col("n").alias("__d"))
    # Counts grow with the distinct values in every window and slice, far beyond the files they come from.
    with_cur = join_null_safe(pairs, cur.hint("merge"), keys + ["__pair"])
    with_prev = join_null_safe(pairs, prev.hint("merge"), keys + ["__prev"])
    both = (
        with_cur.select(*keys, "__pair", "__n1", "__n2", "v", "__c", F.lit(0).cast("long").alias("__d"))
        .unionByName(with_prev.select(*keys, "__pair", "__n1", "__n2", "v", F.lit(0).cast("long").alias("__c"), "__d"))
        .groupBy(*keys, "__pair", "__n1", "__n2", "v")
        .agg(F.sum("__c").alias("__c"), F.sum("__d").alias("__d"))
    )
    n1, n2, c, d = (F.col(x) for x in ("__n1", "__n2", "__c", "__d"))
    e1 = n1 * (c + d) / (n1 + n2)
    e2 = n2 * (c + d) / (n1 + n2)
    p, q = c / n1, d / n2
    m = (p + q) / 2
    kl_p = F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    kl_q = F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)
    return both.groupBy(*keys, F.col("__pair").alias(window)).agg(
        F.sum((c - e1) * (c - e1) / e1 + (d - e2) * (d - e2) / e2).alias("chi_square"),
        (F.sum(F.abs(p - q)) / 2).alias("total_variation"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(kl_p + kl_q) / 2)).alias("js_distance"),
    )


def cumulative_counts(counts: DataFrame, group: str, order: str, weight: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``__cum_end``: the running total of ``weight`` in ``order`` within each ``group``.

    Rows are range-partitioned on (group, order) and written once; each
    partition sums its own rows, and a small table of per-partition totals (one
    row per partition and group) gives every partition the total of the
    partitions before it.  No group is ever gathered whole in one task.
    """
    parts = num_partitions or max(counts.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = stored(counts.repartitionByRange(parts, F.col(group), F.col(order)).withColumn("__part", F.spark_partition_id()), "cumulative-counts")
    local = Window.partitionBy("__part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumn("__local", F.sum(weight).over(local))
    totals = with_local.groupBy("__part", group).agg(F.sum(weight).alias("__part_total"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__part_total").over(before), F.lit(0))).select(
        "__part", group, "__offset"
    )
    # One row per partition and group: bounded by partitions times groups.
    return (
        with_local.join(F.broadcast(offsets), ["__part", group])
        .withColumn("__cum_end", F.col("__offset") + F.col("__local"))
        .drop("__part", "__local", "__offset")
    )


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Linear-interpolated quantiles at 0-based position p(n-1) over non-NULL values."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ]))).filter(F.col("v").isNotNull())
    return quantiles_of_counts(long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("__n")), columns, probs)


def quantiles_of_counts(counts: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """The same from counted values: one row per ``column_name`` and ``v`` with its number of rows ``__n``.

    Values are ranked with distributed cumulative counts, and the two ranks around each position are looked up
    by a join with a small table of targets (columns x probabilities x 2).
    Memory per task is bounded by its range partition, not by the number of
    distinct values of a column.
    """
    spark = counts.sparkSession
    ranked = cumulative_counts(counts, "column_name", "v", "__n").withColumn("__cum_start", F.col("__cum_end") - F.col("__n"))
    sizes = counts.groupBy("column_name").agg(F.sum("__n").alias("__total"))
    grid = spark.createDataFrame(
        [(c, float(p), i) for c in columns for i, p in enumerate(probs)], "column_name string, p double, __i int"
    )
    targets = grid.join(sizes, "column_name", "left").withColumn(
        "__pos", F.col("p") * (F.col("__total") - 1)
    ).select(
        "column_name", "p", "__i",
        (F.col("__pos") - F.floor("__pos")).alias("__frac"),
        F.inline(F.array(
            F.struct(F.lit(0).alias("__side"), F.floor("__pos").cast("long").alias("__rank")),
            F.struct(F.lit(1).alias("__side"), F.ceil("__pos").cast("long").alias("__rank")),
        )),
    )
    # Targets: two rows per column and probability, safe to broadcast.
    hits = ranked.join(
        F.broadcast(targets),
        (ranked["column_name"] == targets["column_name"])
        & (targets["__rank"] >= ranked["__cum_start"])
        & (targets["__rank"] < ranked["__cum_end"]),
    ).select(targets["column_name"], "p", "__i", "__frac", "__side", "v")
    picked = hits.groupBy("column_name", "p", "__i", "__frac").agg(
        F.max(F.when(F.col("__side") == 0, F.col("v"))).alias("__lo"),
        F.max(F.when(F.col("__side") == 1, F.col("v"))).alias("__hi"),
    )
    value = F.col("__lo") + F.col("__frac") * (F.col("__hi") - F.col("__lo"))
    return (
        grid.join(picked, ["column_name", "p", "__i"], "left")
        .select("column_name", "p", value.alias("value"), "__i")
        .orderBy(F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name")), "__i")
        .drop("__i")
    )


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles in one pass; rank error about 1/``accuracy`` of n."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), [float(p) for p in probs], accuracy).alias(c) for c in columns]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.col(c).getItem(i).alias("value"))
        for c in columns
        for i, p in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*entries)))


def top_k_per_group(df: DataFrame, group: str, key: str, order: list, k: int, buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order``, with a ``rank`` column 1..k.

    Rows are first ranked within (group, hash bucket of ``key``) and only
    each bucket's top ``k`` survive; the final ranking per group then sees
    at most ``buckets * k`` rows.  Every global top-k row is in the top k
    of its own bucket, so the result is exact, and no task ever holds all
    rows of a group.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(group, "__bucket").orderBy(*order)
    candidates = (
        df.withColumn("__bucket", bucket)
        .withColumn("__local_rank", F.row_number().over(local))
        .filter(F.col("__local_rank") <= k)
        .drop("__bucket", "__local_rank")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k)


def frequent_items(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values per column; share over all rows.

    Values are counted per column first (combining partially in each task);
    ranking then sees one row per distinct value, split over hash buckets.
    """
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, "column_name", "value", [F.col("count").desc(), F.col("value").asc()], k)
    # ``total`` is a single row.
    return top.crossJoin(F.broadcast(total)).select(
        "column_name", "rank", "value", "count", (F.col("count") / F.col("__rows")).cast("double").alias("share")
    )


def column_profile(df: DataFrame, decimal_columns: list[str]) -> DataFrame:
    """Snapshot profile of every column of a table.

    Counts, exact distinct values, min and max as text (decimals compared as
    numbers, strings as bytes), mean, sample stddev and zeros for decimal
    columns, and character lengths for text columns.
    """
    cols = df.columns
    entries = []
    for c in cols:
        is_num = c in decimal_columns
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("sval"),
            (F.col(c).cast("double") if is_num else F.lit(None).cast("double")).alias("dval"),
            (F.col(c).cast("decimal(38,6)") if is_num else F.lit(None).cast("decimal(38,6)")).alias("nval"),
            (F.lit(None).cast("string") if is_num else F.col(c).cast("string")).alias("tval"),
        ))
    long = df.select(F.inline(F.array(*entries)))
    prof = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("sval").isNull()).alias("null_count"),
        F.count_distinct("sval").alias("distinct_count"),
        F.min("nval").alias("__nmin"),
        F.max("nval").alias("__nmax"),
        F.min("tval").alias("__tmin"),
        F.max("tval").alias("__tmax"),
        F.avg("dval").alias("mean"),
        F.stddev_samp("dval").alias("stddev"),
        F.count_if(F.col("nval") == 0).alias("__zeros"),
        F.min(F.char_length("tval")).alias("min_length"),
        F.max(F.char_length("tval")).alias("max_length"),
        F.avg(F.char_length("tval")).alias("avg_length"),
    )
    is_num = F.col("column_name").isin(*decimal_columns) if decimal_columns else F.lit(False)
    # Decimal min and max are printed at the column's own scale.
    scale_of = {f.name: getattr(f.dataType, "scale", None) for f in df.schema.fields}
    def as_text(col):
        out = None
        for c in decimal_columns:
            s = scale_of.get(c) or 0
            expr = col.cast(f"decimal(38,{s})").cast("string")
            out = (F.when if out is None else out.when)(F.col("column_name") == c, expr)
        return out if out is not None else F.lit(None).cast("string")
    return prof.select(
        "column_name", "row_count", "null_count", F.col("distinct_count").cast("long"),
        F.when(is_num, as_text(F.col("__nmin"))).otherwise(F.col("__tmin")).alias("min_value"),
        F.when(is_num, as_text(F.col("__nmax"))).otherwise(F.col("__tmax")).alias("max_value"),
        "mean", "stddev",
        F.when(is_num, F.col("__zeros")).cast("long").alias("zero_count"),
        F.col("min_length").cast("int"), F.col("max_length").cast("int"), F.col("avg_length").cast("double"),
    )
