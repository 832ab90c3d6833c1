"""Dashboard queries over the fact table, the clean orders and the quarantine."""

from __future__ import annotations

from salesflow.jobs import common
from salesflow.plans import dashboards as d


def sales_kpis(spark, data_dir):
    return d.sales_kpis(common.fact_orders(spark, data_dir))


def sales_by_hour(spark, data_dir):
    return d.sales_by_hour(common.fact_orders(spark, data_dir))


def top_stores(spark, data_dir):
    return d.top_stores(common.fact_orders(spark, data_dir))


def top_categories(spark, data_dir):
    return d.top_categories(common.fact_orders(spark, data_dir))


def orders_by_channel(spark, data_dir):
    return d.orders_by_channel(common.fact_orders(spark, data_dir))


def orders_by_payment(spark, data_dir):
    return d.orders_by_payment(common.fact_orders(spark, data_dir))


def quality_kpis(spark, data_dir):
    return d.quality_kpis(common.orders_silver(spark, data_dir))


def quarantine_count(spark, data_dir):
    return d.quarantine_count(common.products_quarantine(spark, data_dir))


def issues_by_type(spark, data_dir):
    return d.issues_by_type(common.orders_silver(spark, data_dir))


def issues_by_hour(spark, data_dir):
    return d.issues_by_hour(common.orders_silver(spark, data_dir))


def corrected_examples(spark, data_dir):
    return d.corrected_examples(common.orders_silver(spark, data_dir))


def recent_app_orders(spark, data_dir):
    return d.recent_orders(common.load(spark, data_dir, "app_orders"))
