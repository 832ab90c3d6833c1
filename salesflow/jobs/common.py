"""Loading the raw tables and building the clean tables in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans import cleaning, facts
from salesflow.session import prepare

RAW_TABLES = {
    "orders": "bronze_order_lines",
    "customers": "bronze_customers",
    "products": "bronze_products",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_orders(spark, data_dir):
    return load(spark, data_dir, "bronze_order_lines")


def raw_customers(spark, data_dir):
    return load(spark, data_dir, "bronze_customers")


def raw_products(spark, data_dir):
    return load(spark, data_dir, "bronze_products")


def orders_silver(spark, data_dir):
    return cleaning.orders_silver(raw_orders(spark, data_dir))


def customers_silver(spark, data_dir):
    return cleaning.customers_silver(raw_customers(spark, data_dir))


def products_silver(spark, data_dir):
    return cleaning.products_silver(raw_products(spark, data_dir))


def products_quarantine(spark, data_dir):
    return cleaning.products_quarantine(raw_products(spark, data_dir))


def fact_orders(spark, data_dir):
    """The fact table as the refresh builds it, computed in one batch plan."""
    return facts.fact_orders(
        orders_silver(spark, data_dir), customers_silver(spark, data_dir), products_silver(spark, data_dir)
    )


def return_predictions(spark, data_dir):
    return facts.return_predictions(orders_silver(spark, data_dir))


def prepare_session(spark: SparkSession) -> None:
    prepare(spark)
