"""Refresh jobs: raw tables are seeded into a namespace, then streamed into derived tables.

Each job works in a fresh folder below the shared checkpoint folder and
returns the table it maintains, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.plans.reports import RUN_STAMPED_KEY
from salesflow.session import new_run_dir
from salesflow.sources.schemas import BATCH_COLUMN, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS
from salesflow.sources.tables import (
    append_by_name,
    append_rows_by_name,
    change_feed,
    number_arrivals,
    number_runs,
    seed_table,
    seed_tables,
)
from salesflow.streaming import aggregates, refresh


def seed_raw(spark, data_dir, raw_root, orders_by_run: bool = False, tables=("customers", "products", "orders")) -> None:
    """Create the raw namespace from the given tables (once).

    With ``orders_by_run`` the order lines are appended as load runs, one
    batch per ``RegisterDate``, so derived tables can be traced to the run
    that delivered each row.
    """
    if "customers" in tables:
        seed_table(common.raw_customers(spark, data_dir), f"{raw_root}/customers")
    if "products" in tables:
        seed_table(common.raw_products(spark, data_dir), f"{raw_root}/products")
    if "orders" not in tables:
        return
    orders = common.raw_orders(spark, data_dir)
    if orders_by_run:
        runs = number_runs(orders, "RegisterDate")
        append_by_name(runs, f"{raw_root}/orders", RAW_ORDER_COLUMNS)
    else:
        seed_table(orders, f"{raw_root}/orders")


def _fresh(spark, data_dir, name, orders_by_run=False, tables=("customers", "products", "orders")):
    run = new_run_dir(spark, name)
    seed_raw(spark, data_dir, f"{run}/raw", orders_by_run, tables)
    return run, refresh.layout_for(spark, f"{run}/raw", f"{run}/out")


# The raw table each clean table is streamed from.
CLEAN_SOURCES = {
    "customers_silver": "customers",
    "products_silver": "products",
    "products_quarantine": "products",
    "orders_silver": "orders",
}


def _one_clean_table(spark, data_dir, name):
    common.prepare_session(spark)
    _, layout = _fresh(spark, data_dir, name, tables=(CLEAN_SOURCES[name],))
    query = refresh.start_clean_table(spark, layout, name)
    query.awaitTermination()
    return refresh.read_table(spark, layout.table(name))


def refresh_customers_silver(spark, data_dir):
    return _one_clean_table(spark, data_dir, "customers_silver")


def refresh_products_silver(spark, data_dir):
    return _one_clean_table(spark, data_dir, "products_silver")


def refresh_products_quarantine(spark, data_dir):
    return _one_clean_table(spark, data_dir, "products_quarantine")


def refresh_orders_silver(spark, data_dir):
    return _one_clean_table(spark, data_dir, "orders_silver")


def _full_pipeline(spark, data_dir, name):
    common.prepare_session(spark)
    run = new_run_dir(spark, name)
    seed_raw(spark, data_dir, f"{run}/raw")
    counts = refresh.refresh_pipeline(spark, f"{run}/raw", f"{run}/out")
    return run, counts


def refresh_fact_orders(spark, data_dir):
    run, _ = _full_pipeline(spark, data_dir, "refresh_fact_orders")
    return refresh.current_table(spark, f"{run}/out", "fact_orders")


def refresh_return_predictions(spark, data_dir):
    run, _ = _full_pipeline(spark, data_dir, "refresh_return_predictions")
    return refresh.current_table(spark, f"{run}/out", "predicciones_devolucion")


def refresh_all_tables(spark, data_dir):
    _, counts = _full_pipeline(spark, data_dir, "refresh_all_tables")
    return counts


def continuous_refresh(spark, data_dir):
    common.prepare_session(spark)
    run = new_run_dir(spark, "continuous_refresh")
    seed_raw(spark, data_dir, f"{run}/raw")
    return refresh.continuous_refresh(spark, f"{run}/raw", f"{run}/out")


def change_feed_orders_silver(spark, data_dir, start_batch: int | None = None, end_batch: int | None = None):
    """Clean order lines gained in a range of load runs (default: all runs)."""
    common.prepare_session(spark)
    _, layout = _fresh(spark, data_dir, "change_feed_orders_silver", orders_by_run=True, tables=("orders",))
    query = refresh.start_clean_table(spark, layout, "orders_silver")
    query.awaitTermination()
    return change_feed(spark, layout.table("orders_silver"), start_batch, end_batch)


def _refreshed_by_run(spark, data_dir, name):
    """All derived tables, refreshed from order lines and products that know their load run."""
    common.prepare_session(spark)
    run = new_run_dir(spark, name)
    seed_raw(spark, data_dir, f"{run}/raw", orders_by_run=True, tables=("customers", "orders"))
    stamp = F.nullif(F.regexp_extract("item", RUN_STAMPED_KEY, 1), F.lit(""))
    append_by_name(number_arrivals(common.raw_products(spark, data_dir), stamp), f"{run}/raw/products", RAW_PRODUCT_COLUMNS)
    refresh.refresh_pipeline(spark, f"{run}/raw", f"{run}/out")
    return refresh.layout_for(spark, f"{run}/raw", f"{run}/out")


#: The tables whose gains consumers follow, and the column that names a record.
FOLLOWED_TABLES = {"products_silver": "item", "fact_orders": "order_id", "predicciones_devolucion": "order_id"}


def change_feed_derived_tables(spark, data_dir, start_batch: int | None = None, end_batch: int | None = None):
    """Records that products, facts and predictions gained in a range of load runs, with their rows.

    ``change_feed`` returns the full rows of each table; this counts them per record.
    """
    layout = _refreshed_by_run(spark, data_dir, "change_feed_derived_tables")
    out = None
    for name, key in FOLLOWED_TABLES.items():
        gained = change_feed(spark, layout.table(name), start_batch, end_batch)
        one = gained.groupBy(F.lit(name).alias("table_name"), BATCH_COLUMN, F.col(key).alias("record_key"), "_change_type").agg(F.count(F.lit(1)).alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out


def fact_orders_by_batch(spark, data_dir):
    """Clean lines and fact rows of every load run, with their gross sales."""
    layout = _refreshed_by_run(spark, data_dir, "fact_orders_by_batch")
    runs = spark.read.parquet(layout.raw_table("orders")).groupBy(BATCH_COLUMN).agg(F.min("RegisterDate").alias("register_date"))
    feed = change_feed(spark, layout.table("orders_silver")).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("feed_rows"))
    fact = change_feed(spark, layout.table("fact_orders")).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("order_amount").alias("ventas"))
    found = runs.join(feed, BATCH_COLUMN, "left").join(fact, BATCH_COLUMN, "left").fillna(0, ["feed_rows", "fact_rows"])
    return found.select(BATCH_COLUMN, "register_date", "feed_rows", "fact_rows", "ventas").orderBy(BATCH_COLUMN)


def seed_bronze_tables(spark, data_dir):
    """Create the three raw tables once; a second call with other seeds changes nothing."""
    common.prepare_session(spark)
    namespace = f"{new_run_dir(spark, 'seed_bronze_tables')}/bronze"
    seeds = {
        "orders": common.raw_orders(spark, data_dir),
        "customers": common.raw_customers(spark, data_dir),
        "products": common.raw_products(spark, data_dir),
    }
    seed_tables(spark, seeds, namespace)
    changed = {name: df.limit(0) for name, df in seeds.items()}
    return seed_tables(spark, changed, namespace)


def streaming_sales_by_hour(spark, data_dir):
    """Hourly gross sales maintained by a streaming aggregate over the fact table's stream."""
    run, _ = _full_pipeline(spark, data_dir, "streaming_sales_by_hour")
    out = f"{run}/out"
    fact_path = f"{out}/gen={refresh.current_generation(spark, out)}/fact_orders"
    facts = spark.readStream.schema(spark.read.parquet(fact_path).schema).parquet(fact_path)
    target = f"{run}/sales_by_hour"
    aggregates.run_complete(aggregates.sales_by_hour_stream(facts), target, f"{run}/_checkpoints/sales_by_hour", "sales_by_hour").awaitTermination()
    return aggregates.latest_snapshot(spark, target)


def streaming_issue_counts(spark, data_dir):
    """Clean order lines per defect class, maintained as raw lines stream in."""
    common.prepare_session(spark)
    run, layout = _fresh(spark, data_dir, "streaming_issue_counts", tables=("orders",))
    path = layout.raw_table("orders")
    raw = refresh.stream_table(spark, path, refresh.raw_schema(spark, path, RAW_ORDER_COLUMNS))
    target = f"{run}/issue_counts"
    aggregates.run_complete(aggregates.issue_counts_stream(raw), target, f"{run}/_checkpoints/issue_counts", "issue_counts").awaitTermination()
    return aggregates.latest_snapshot(spark, target)


def streaming_confusion_counts(spark, data_dir):
    """Hourly and daily confusion counts maintained over the prediction log's stream."""
    run, _ = _full_pipeline(spark, data_dir, "streaming_confusion_counts")
    out = f"{run}/out"
    log_path = f"{out}/gen={refresh.current_generation(spark, out)}/predicciones_devolucion"
    log = spark.readStream.schema(spark.read.parquet(log_path).schema).parquet(log_path)
    target = f"{run}/confusion"
    aggregates.run_complete(aggregates.confusion_counts_stream(log), target, f"{run}/_checkpoints/confusion", "confusion").awaitTermination()
    return aggregates.latest_snapshot(spark, target)


def refresh_expectation_log(spark, data_dir):
    """Rule pass and fail counts recorded by the incremental refresh, per table and micro-batch.

    The raw orders arrive in two increments (load runs before and from the
    middle of the period), so the log shows one entry per rule and refresh.
    """
    common.prepare_session(spark)
    run = new_run_dir(spark, "refresh_expectation_log")
    raw = f"{run}/raw"
    seed_table(common.raw_customers(spark, data_dir), f"{raw}/customers")
    seed_table(common.raw_products(spark, data_dir), f"{raw}/products")
    orders = common.raw_orders(spark, data_dir)
    runs = number_runs(orders, "RegisterDate")
    last = runs.agg(F.max(BATCH_COLUMN)).first()[0] or 0
    for part in (runs.filter(F.col(BATCH_COLUMN) <= last // 2), runs.filter(F.col(BATCH_COLUMN) > last // 2)):
        append_rows_by_name(part, f"{raw}/orders", RAW_ORDER_COLUMNS)
        refresh.refresh_pipeline(spark, raw, f"{run}/out")
    out = f"{run}/out"
    log = spark.read.parquet(f"{out}/gen={refresh.current_generation(spark, out)}/_expectations")
    return log.select("table_name", "rule_name", "action", "passed", "failed", "run_id", F.col("batch").cast("long")).orderBy(
        "table_name", "rule_name", "run_id", "batch"
    )
