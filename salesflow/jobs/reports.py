"""Report jobs over the raw, clean and fact tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.operators.quality import expectation_counts
from salesflow.plans import cleaning, identities, reports
from salesflow.session import new_run_dir
from salesflow.sources.keyed import merge_keyed, read_keyed
from salesflow.sources.schemas import BATCH_COLUMN, RAW_ORDER_COLUMNS
from salesflow.sources.tables import number_runs


def item_name_repairs(spark, data_dir):
    return reports.item_name_repairs(common.raw_orders(spark, data_dir))


def raw_typing_failures(spark, data_dir):
    return reports.raw_typing_failures({
        "bronze_order_lines": common.raw_orders(spark, data_dir),
        "bronze_customers": common.raw_customers(spark, data_dir),
        "bronze_products": common.raw_products(spark, data_dir),
    })


def quarantine_by_reason(spark, data_dir):
    return reports.quarantine_by_reason(common.products_quarantine(spark, data_dir), common.raw_products(spark, data_dir))


def daily_sales_by_store(spark, data_dir):
    return reports.daily_sales_by_store(common.fact_orders(spark, data_dir))


def run_intake_report(spark, data_dir):
    return reports.run_intake_report(common.raw_orders(spark, data_dir))


def late_order_lines(spark, data_dir):
    return reports.late_order_lines(common.raw_orders(spark, data_dir))


def repeated_raw_lines(spark, data_dir):
    return reports.repeated_raw_lines(common.raw_orders(spark, data_dir))


def duplicate_customer_emails(spark, data_dir):
    return reports.duplicate_customer_emails(common.customers_silver(spark, data_dir), common.raw_customers(spark, data_dir))


def resolve_customer_identities(spark, data_dir):
    """Which customer registrations are one person, through any chain of shared emails and phones."""
    return identities.customer_identities(common.customers_silver(spark, data_dir))


def sales_overstatement_by_store(spark, data_dir):
    return reports.sales_overstatement(common.raw_orders(spark, data_dir), common.customers_silver(spark, data_dir), common.products_silver(spark, data_dir))


def orphan_fact_lines(spark, data_dir):
    return reports.orphan_fact_lines(
        common.orders_silver(spark, data_dir), common.customers_silver(spark, data_dir), common.products_silver(spark, data_dir)
    )


def customer_sales_summary(spark, data_dir):
    return reports.customer_sales_summary(common.fact_orders(spark, data_dir))


def item_sales_ranking(spark, data_dir):
    return reports.item_sales_ranking(common.fact_orders(spark, data_dir))


def return_rate_by_segment(spark, data_dir):
    return reports.return_rate_by_segment(common.orders_silver(spark, data_dir))


def dimension_growth_by_run(spark, data_dir):
    return reports.dimension_growth_by_run(common.raw_customers(spark, data_dir), common.raw_products(spark, data_dir))


def approx_distinct_customers_by_day(spark, data_dir):
    return reports.approx_distinct_customers_by_day(common.orders_silver(spark, data_dir))


def approx_heavy_items(spark, data_dir):
    return reports.heavy_items(common.orders_silver(spark, data_dir))


def expectation_report(spark, data_dir):
    """Passes and failures of every quality rule over all raw rows, before any drop."""
    customers = expectation_counts(
        cleaning.project_customers(common.raw_customers(spark, data_dir)), "customers_silver", cleaning.CUSTOMER_RULES
    )
    products = expectation_counts(
        cleaning.valid_products(common.raw_products(spark, data_dir)), "products_silver", cleaning.PRODUCT_RULES
    )
    orders = expectation_counts(
        cleaning.project_orders(common.raw_orders(spark, data_dir)), "orders_silver", cleaning.ORDER_RULES
    )
    return customers.unionByName(products).unionByName(orders)


def upsert_order_line_versions(spark, data_dir, increments: int = 4):
    """Merge raw lines into the current-version table as their load runs arrive, then replay the last increment.

    Every merge rewrites only the parts of the table that its order ids fall in.
    """
    table = f"{new_run_dir(spark, 'upsert_order_line_versions')}/current_lines"
    raw = number_runs(common.raw_orders(spark, data_dir), "RegisterDate").filter(F.col("order").isNotNull())
    last = raw.agg(F.max(BATCH_COLUMN)).first()[0] or 0
    bounds = [last * i // increments for i in range(increments + 1)]
    steps = [(F.col(BATCH_COLUMN) > low) & (F.col(BATCH_COLUMN) <= high) for low, high in zip(bounds, bounds[1:])]
    for version, runs in enumerate(steps + steps[-1:]):
        merge_keyed(raw.filter(runs).drop(BATCH_COLUMN), table, "order", version, reports.merge_versions)
    return read_keyed(spark, table).select(*[F.col(f"`{c}`") for c in RAW_ORDER_COLUMNS])
