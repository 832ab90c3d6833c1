"""App order jobs: conform submissions, capture them, copy the stored table, report."""

from __future__ import annotations

from salesflow.jobs import common
from salesflow.session import new_run_dir
from salesflow.sources import app_orders
from salesflow.sources.keyed import merge_keyed, read_keyed
from salesflow.sources.schemas import APP_ORDER_COLUMNS
from salesflow.sources.tables import append_by_name, completed_batch_ids, table_exists
from salesflow.streaming.refresh import read_table


def conform_app_order_requests(spark, data_dir):
    """Submissions in the stored schema; the number of rejected ones is written beside them."""
    run, requests = new_run_dir(spark, "conform_app_order_requests"), common.load(spark, data_dir, "app_order_requests")
    app_orders.rejected_requests(requests).write.parquet(f"{run}/rejected")
    return _store(spark, app_orders.conform_requests(requests), f"{run}/conformed")


def _store(spark, df, path):
    """Write a new version of a stored table under ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def capture_app_orders(spark, data_dir):
    """Insert conformed submissions into the stored orders, twice: the replay adds nothing.

    Each insert rewrites only the parts of the stored table that its order ids fall in.
    """
    table = f"{new_run_dir(spark, 'capture_app_orders')}/app_orders"
    merge_keyed(common.load(spark, data_dir, "app_orders").select(*APP_ORDER_COLUMNS), table, "order_id", 0, lambda _, rows: rows)
    incoming = app_orders.conform_requests(common.load(spark, data_dir, "app_order_requests"))
    for version in (1, 2):
        merge_keyed(incoming, table, "order_id", version, app_orders.capture)
    return read_keyed(spark, table).select(*APP_ORDER_COLUMNS)


def sync_app_orders(spark, data_dir):
    """Copy the operational orders into a lake table; a second sync adds nothing.

    The source is read in parallel ranges of its key.  Each sync appends its new
    rows as one batch, published all at once.
    """
    run = new_run_dir(spark, "sync_app_orders")
    target = f"{run}/lake_app_orders"
    table = common.load(spark, data_dir, "app_orders")
    source = app_orders.read_in_ranges(table, "order_id", app_orders.key_ranges(table, "order_id", spark.sparkContext.defaultParallelism))
    for _ in range(2):
        current = spark.read.parquet(target) if table_exists(spark, target) else None
        sync_id = max(completed_batch_ids(spark, target), default=0) + 1
        append_by_name(app_orders.rows_to_sync(source, current), target, APP_ORDER_COLUMNS, batch_id=sync_id)
    return spark.read.parquet(target).select(*APP_ORDER_COLUMNS)


def fact_app_orders(spark, data_dir):
    """App orders in fact-table form, loaded twice: the second load adds nothing."""
    fact_table = f"{new_run_dir(spark, 'fact_app_orders')}/fact_orders"
    customers, products = common.customers_silver(spark, data_dir), common.products_silver(spark, data_dir)
    for _ in range(2):
        app_orders.load_app_facts(common.load(spark, data_dir, "app_orders"), customers, products, fact_table)
    return read_table(spark, fact_table)


def app_capture_report(spark, data_dir):
    return app_orders.capture_report(
        common.load(spark, data_dir, "app_orders"), common.load(spark, data_dir, "app_order_requests")
    )


def capture_from_stream(spark, requests_path, stored, run):
    """Stream submissions landed in ``requests_path`` into a copy of the stored orders."""
    from salesflow.streaming import capture

    target = f"{run}/app_orders"
    capture.seed_store(stored, target)
    capture.capture_stream(spark, requests_path, target, f"{run}/_checkpoints/app_capture").awaitTermination()
    return capture.read_store(spark, target)
