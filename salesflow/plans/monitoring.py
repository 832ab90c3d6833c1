"""Monitors of the fact table, the product table and the return-prediction log.

* time series on the fact table: hourly and daily profiles, overall and per
  slice, and their drift from the previous window;
* snapshot on products: profile and drift between two refreshes;
* inference log: confusion counts, classification quality and drift of
  scores, predictions and labels, per model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.time import GRANULARITY_SECONDS, window_start
from salesflow.operators import profiling

FACT_NUMERIC = ["order_amount", "quantity", "order_discount"]
FACT_CATEGORICAL = ["sales_channel", "payment_method", "order_status"]
FACT_QUANTILE_COLUMNS = ["order_amount", "quantity", "order_discount", "unit_price"]
FACT_FREQUENT_COLUMNS = [
    "store_name", "payment_method", "payment_brand", "sales_channel", "order_status", "item_category", "product_brand",
]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
SLICE_COLUMNS = ["sales_channel", "payment_method"]
SLICE_EXPRESSIONS = [
    "order_amount - order_discount >= 500", "sales_channel = 'online' AND quantity > 1", "customer_id IS NULL", "member_type",
]
GRANULARITIES = ["1 hour", "1 day"]
DRIFT_NUMERIC = ["order_amount", "quantity"]
DRIFT_CATEGORICAL = ["sales_channel", "payment_method", "order_status", "store_name"]

SLICE_KEYS = ["granularity", "slice_key", "slice_value"]


def _seconds(granularity: Column) -> Column:
    out = None
    for name, secs in GRANULARITY_SECONDS.items():
        out = (F.when if out is None else out.when)(granularity == name, F.lit(secs))
    return out


def previous_window(ts: Column) -> Column:
    """The calendar window before ``ts``, one granularity earlier (needs a ``granularity`` column)."""
    return F.timestamp_seconds(F.unix_seconds(ts) - _seconds(F.col("granularity")))


def next_window(ts: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts) + _seconds(F.col("granularity")))


def _previous_for(alias: str):
    def prev(ts: Column) -> Column:
        return F.timestamp_seconds(F.unix_seconds(ts) - _seconds(F.col(f"{alias}.granularity")))
    return prev


def windowed(df: DataFrame, ts: str, granularities: list[str] = GRANULARITIES) -> DataFrame:
    """Each row once per granularity, with ``granularity`` and ``window_start``; NULL times skipped."""
    return df.filter(F.col(ts).isNotNull()).select(
        "*",
        F.inline(F.array(*[
            F.struct(F.lit(g).alias("granularity"), window_start(ts, g).alias("window_start")) for g in granularities
        ])),
    )


def value_counts(
    df: DataFrame, ts: str, numeric: list[str], categorical: list[str], slices: list[str], granularities: list[str] = GRANULARITIES
) -> DataFrame:
    """Rows per column value, slice results and window of the finest granularity.

    Every fact row is counted here once per column; windows and slices are
    expanded from these counts afterwards (which skips NULL times), so their number does not multiply
    the rows that are shuffled.  Slices are SQL expressions over the columns
    of ``df``; the result of the i-th is ``slice_i`` as text.
    """
    finest = min(granularities, key=GRANULARITY_SECONDS.get)
    results = [F.expr(text).cast("string").alias(f"slice_{i}") for i, text in enumerate(slices)]
    rows = df.select(
        window_start(ts, finest).alias("__time"), *results, *[c for c in dict.fromkeys([*numeric, *categorical])])
    keys = ["__time", *[f"slice_{i}" for i in range(len(slices))]]
    long = profiling.unpivot_values(rows, numeric, categorical, keys)
    return long.groupBy(*keys, "column_name", "sval", "dval").agg(F.count(F.lit(1)).alias("n"))


def sliced(counts: DataFrame, slices: list[str], overall: bool = True) -> DataFrame:
    """Each count once overall (slice NULL) and once per slicing expression with its result."""
    none = F.lit(None).cast("string")
    entries = [F.struct(none.alias("slice_key"), none.alias("slice_value"))] if overall else []
    entries += [F.struct(F.lit(s).alias("slice_key"), F.col(f"slice_{i}").alias("slice_value")) for i, s in enumerate(slices)]
    return counts.select("*", F.inline(F.array(*entries)))


PROFILE_MEASURES = ["row_count", "null_count", "distinct_count", "min", "max", "mean", "stddev"]


def profile_time_series(fact: DataFrame, exact_distinct: bool = True, ts: str = "order_timestamp") -> DataFrame:
    counts = windowed(value_counts(fact, ts, FACT_NUMERIC, FACT_CATEGORICAL, []), "__time")
    keys = ["granularity", "window_start"]
    return profiling.profile_counts(counts, keys, exact_distinct).select(*keys, "column_name", *PROFILE_MEASURES)


def profile_slices(
    fact: DataFrame, ts: str = "order_timestamp", slices: list[str] = SLICE_COLUMNS, overall: bool = True
) -> DataFrame:
    """Profile per window and slice; ``slices`` are column names or other SQL expressions."""
    counts = sliced(windowed(value_counts(fact, ts, FACT_NUMERIC, FACT_CATEGORICAL, slices), "__time"), slices, overall)
    keys = ["granularity", "window_start", "slice_key", "slice_value"]
    return profiling.profile_counts(counts, keys).select(*keys, "column_name", *PROFILE_MEASURES)


def drift_summary(profile: DataFrame) -> DataFrame:
    return profiling.summary_drift(profile, SLICE_KEYS, "window_start", _previous_for("cur")).select(
        "granularity", "window_start", "slice_key", "slice_value", "column_name",
        "count_delta", "null_rate_delta", "distinct_delta", "mean_delta",
    )


def slice_values(counts: DataFrame, columns: list[str], slices: list[str], as_text: bool) -> DataFrame:
    """The counted non-NULL values of some columns, in every window and slice."""
    value = F.col("sval" if as_text else "dval").alias("v")
    wanted = counts.filter(F.col("column_name").isin(columns))
    return sliced(windowed(wanted, "__time"), slices).select(*SLICE_KEYS, "window_start", "column_name", value, "n").filter("v IS NOT NULL")


def numeric_drift_of(values: DataFrame) -> DataFrame:
    return profiling.numeric_drift(values, SLICE_KEYS + ["column_name"], "window_start", _previous_for("c"), next_window).select(
        "granularity", "window_start", "slice_key", "slice_value", "column_name", "ks", "wasserstein", "psi"
    )


def categorical_drift_of(values: DataFrame) -> DataFrame:
    return profiling.categorical_drift(values, SLICE_KEYS + ["column_name"], "window_start", _previous_for("c")).select(
        "granularity", "window_start", "slice_key", "slice_value", "column_name",
        "chi_square", "total_variation", "js_distance",
    )


def drift_numeric(fact: DataFrame, ts: str = "order_timestamp", columns=DRIFT_NUMERIC, slices=SLICE_COLUMNS) -> DataFrame:
    return numeric_drift_of(slice_values(value_counts(fact, ts, columns, [], slices), columns, slices, as_text=False))


def drift_categorical(fact: DataFrame, ts: str = "order_timestamp", columns=DRIFT_CATEGORICAL, slices=SLICE_COLUMNS) -> DataFrame:
    return categorical_drift_of(slice_values(value_counts(fact, ts, [], columns, slices), columns, slices, as_text=True))


PRODUCT_DECIMALS = ["price", "msrp"]
PRODUCT_CATEGORICAL_DRIFT = ["brand", "sales_channel", "size", "fit", "style"]


def profile_snapshot(products: DataFrame) -> DataFrame:
    return profiling.column_profile(products, PRODUCT_DECIMALS)


def snapshot_counts(products: DataFrame) -> DataFrame:
    """Rows per value of every column; counts of separate sets of products can be added up."""
    text = [c for c in products.columns if c not in PRODUCT_DECIMALS]
    long = profiling.unpivot_values(products, [c for c in products.columns if c in PRODUCT_DECIMALS], text, [])
    return long.groupBy("column_name", "sval", "dval").agg(F.count(F.lit(1)).alias("n"))


def drift_snapshot(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Drift of every column between two refreshes of a table without a time column."""
    return drift_of_counts(snapshot_counts(previous.select(*current.columns)), snapshot_counts(current), current.columns)


def drift_of_counts(previous: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """The same from the value counts of both refreshes.

    The two snapshots are labelled 0 (previous) and 1 (current) and go
    through the same window-pair statistics as the time-series monitor.
    """
    both = previous.withColumn("__snap", F.lit(0)).unionByName(current.withColumn("__snap", F.lit(1)))
    back, forth = (lambda s: s - 1), (lambda s: s + 1)
    summary = profiling.summary_drift(profiling.profile_counts(both, ["__snap"]), [], "__snap", back)
    numbers = both.filter(F.col("column_name").isin(PRODUCT_DECIMALS) & F.col("dval").isNotNull()).select("column_name", "__snap", F.col("dval").alias("v"), "n")
    num = profiling.numeric_drift(numbers, ["column_name"], "__snap", back, forth)
    texts = both.filter(F.col("column_name").isin(PRODUCT_CATEGORICAL_DRIFT) & F.col("sval").isNotNull()).select("column_name", "__snap", F.col("sval").alias("v"), "n")
    cat = profiling.categorical_drift(texts, ["column_name"], "__snap", back)
    base = current.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return (
        base.join(summary.filter(F.col("__snap") == 1).drop("__snap"), "column_name", "left")
        .join(num.filter(F.col("__snap") == 1).drop("__snap"), "column_name", "left")
        .join(cat.filter(F.col("__snap") == 1).drop("__snap"), "column_name", "left")
        .select(
            "column_name", "count_delta", "null_rate_delta", "distinct_delta",
            F.when(F.col("column_name").isin(*PRODUCT_DECIMALS), F.col("mean_delta")).alias("mean_delta"),
            "ks", "wasserstein", "psi", "chi_square", "total_variation", "js_distance",
        )
    )


def prediction_counts(log: DataFrame) -> DataFrame:
    """Rows per model, hour, label, prediction and score: the log's own columns and ``n``."""
    return log.groupBy("model_id", window_start("order_ts", "1 hour").alias("order_ts"), "label", "prediction_label", "prediction_score").agg(
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(log: DataFrame, granularities: list[str] = GRANULARITIES, include_all: bool = True) -> DataFrame:
    """Counts per model, window, label and prediction; 'all' covers every row (window NULL).

    ``log`` may be counted already, by ``prediction_counts``.
    """
    entries = [
        F.struct(F.lit(g).alias("granularity"), window_start("order_ts", g).alias("window_start")) for g in granularities
    ]
    if include_all:
        entries.append(F.struct(F.lit("all").alias("granularity"), F.lit(None).cast("timestamp").alias("window_start")))
    expanded = log.select("model_id", "order_ts", "label", "prediction_label", profiling.rows_behind(log).alias("n"), F.inline(F.array(*entries)))
    expanded = expanded.filter((F.col("granularity") == "all") | F.col("order_ts").isNotNull())
    return expanded.groupBy("model_id", "granularity", "window_start", "label", "prediction_label").agg(
        F.sum("n").alias("n")
    )


def classification_quality(confusion: DataFrame) -> DataFrame:
    """Accuracy and per-class, macro and weighted precision, recall and F1 from confusion counts."""
    keys = ["model_id", "granularity", "window_start"]
    n = F.col("n")
    per = confusion.groupBy(*keys).agg(
        F.sum(n).alias("total"),
        F.sum(F.when(F.col("label") == F.col("prediction_label"), n).otherwise(0)).alias("correct"),
        *[
            agg
            for c in (0, 1)
            for agg in (
                F.sum(F.when((F.col("label") == c) & (F.col("prediction_label") == c), n).otherwise(0)).alias(f"tp{c}"),
                F.sum(F.when(F.col("prediction_label") == c, n).otherwise(0)).alias(f"pred{c}"),
                F.sum(F.when(F.col("label") == c, n).otherwise(0)).alias(f"act{c}"),
            )
        ],
    )
    def ratio(a, b):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))
    cols = []
    for c in (0, 1):
        p, r = ratio(f"tp{c}", f"pred{c}"), ratio(f"tp{c}", f"act{c}")
        cols += [p.alias(f"precision{c}"), r.alias(f"recall{c}")]
    per = per.select(*keys, "total", "correct", "act0", "act1", *cols)
    for c in (0, 1):
        p, r = F.col(f"precision{c}"), F.col(f"recall{c}")
        per = per.withColumn(f"f1{c}", F.when((p + r) != 0, 2 * p * r / (p + r)))
    entries = [F.struct(F.lit("accuracy").alias("metric"), F.lit(None).cast("string").alias("class"),
                        F.when(F.col("total") != 0, F.col("correct") / F.col("total")).alias("value"))]
    support = F.col("act0") + F.col("act1")
    for m in ("precision", "recall", "f1"):
        for c in (0, 1):
            entries.append(F.struct(F.lit(m).alias("metric"), F.lit(str(c)).alias("class"), F.col(f"{m}{c}").alias("value")))
        entries.append(F.struct(F.lit(m).alias("metric"), F.lit("macro").alias("class"),
                                ((F.col(f"{m}0") + F.col(f"{m}1")) / 2).alias("value")))
        entries.append(F.struct(F.lit(m).alias("metric"), F.lit("weighted").alias("class"),
                                F.when(support != 0, (F.col(f"{m}0") * F.col("act0") + F.col(f"{m}1") * F.col("act1")) / support).alias("value")))
    return per.select(*keys, F.inline(F.array(*entries))).select(*keys, "metric", "class", F.col("value").cast("double"))


def prediction_drift(log: DataFrame) -> DataFrame:
    """Drift of score (numeric), prediction and label (categorical) per model and window; ``log`` may be counted already."""
    w = windowed(log.select("model_id", "order_ts", "prediction_score", "prediction_label", "label", profiling.rows_behind(log).alias("n")), "order_ts")
    keys = ["model_id", "granularity", "column_name"]
    nvals = w.select("model_id", "granularity", "window_start", F.lit("prediction_score").alias("column_name"),
                     F.col("prediction_score").cast("double").alias("v"), "n").filter(F.col("v").isNotNull())
    num = profiling.numeric_drift(nvals, keys, "window_start", _previous_for("c"), next_window)
    cvals = w.select("model_id", "granularity", "window_start", "n", F.inline(F.array(
        F.struct(F.lit("prediction_label").alias("column_name"), F.col("prediction_label").cast("string").alias("v")),
        F.struct(F.lit("label").alias("column_name"), F.col("label").cast("string").alias("v")),
    ))).filter(F.col("v").isNotNull())
    cat = profiling.categorical_drift(cvals, keys, "window_start", _previous_for("c"))
    none = F.lit(None).cast("double")
    return num.select(
        "model_id", "granularity", "window_start", "column_name", "ks", "wasserstein", "psi",
        none.alias("chi_square"), none.alias("total_variation"), none.alias("js_distance"),
    ).unionByName(cat.select(
        "model_id", "granularity", "window_start", "column_name",
        none.alias("ks"), none.alias("wasserstein"), none.alias("psi"), "chi_square", "total_variation", "js_distance",
    ))
