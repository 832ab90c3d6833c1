"""Generator jobs: new order runs and dimension clones appended to a raw namespace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.operators.relational import dense_index
from salesflow.plans import generator
from salesflow.session import new_run_dir
from salesflow.sources.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS
from salesflow.sources.tables import append_rows_by_name, seed_table

# Run time and seed of the registered runs, so reruns reproduce them.
RUN_TIME = datetime(2026, 3, 30, 0, 0, 0)
RUN_SEED = 20260330


def generate_order_run(spark, data_dir):
    """One load run as large as the given raw order table, appended to a raw namespace."""
    common.prepare_session(spark)
    raw = f"{new_run_dir(spark, 'generate_order_run')}/raw"
    orders = common.raw_orders(spark, data_dir)
    n = orders.count()
    seed_table(common.raw_customers(spark, data_dir), f"{raw}/customers")
    seed_table(common.raw_products(spark, data_dir), f"{raw}/products")
    run = generator.generate_orders(
        spark.read.parquet(f"{raw}/customers"), spark.read.parquet(f"{raw}/products"), n, RUN_SEED, RUN_TIME
    )
    target = f"{raw}/orders_run"
    append_rows_by_name(run, target, RAW_ORDER_COLUMNS)
    return spark.read.parquet(target)


def generator_repeatability(spark, data_dir):
    """Two runs of one seed and stamp, the second from reshuffled tables, and how many of them hold each line.

    Lines are compared by the SHA-256 of all their columns, so that no whole line is moved or stored.
    """
    common.prepare_session(spark)
    n = common.raw_orders(spark, data_dir).count()
    customers, products = common.raw_customers(spark, data_dir), common.raw_products(spark, data_dir)
    # Divided differently, the second run shares no step of the first.
    parts = spark.sparkContext.defaultParallelism * 3 + n // 300_000
    runs = [
        generator.generate_orders(customers, products, n, RUN_SEED, RUN_TIME),
        generator.generate_orders(customers.repartition(7), products.repartition(3), n, RUN_SEED, RUN_TIME, num_partitions=parts),
    ]
    return generator.runs_by_line(*runs)


def clone_customers_run(spark, data_dir, n: int = 10_000):
    common.prepare_session(spark)
    raw = f"{new_run_dir(spark, 'clone_customers_run')}/raw"
    seed_table(common.raw_customers(spark, data_dir), f"{raw}/customers")
    clones = generator.clone_customers(spark.read.parquet(f"{raw}/customers"), n, RUN_SEED, RUN_TIME)
    staged = f"{raw}/customers_new"
    clones.write.parquet(staged)
    append_rows_by_name(spark.read.parquet(staged), f"{raw}/customers", RAW_CUSTOMER_COLUMNS)
    return spark.read.parquet(staged)


def clone_products_run(spark, data_dir, n: int = 2_000):
    common.prepare_session(spark)
    raw = f"{new_run_dir(spark, 'clone_products_run')}/raw"
    seed_table(common.raw_products(spark, data_dir), f"{raw}/products")
    clones = generator.clone_products(spark.read.parquet(f"{raw}/products"), n, RUN_SEED, RUN_TIME)
    staged = f"{raw}/products_new"
    clones.write.parquet(staged)
    append_rows_by_name(spark.read.parquet(staged), f"{raw}/products", RAW_PRODUCT_COLUMNS)
    return spark.read.parquet(staged)


def dense_index_customers(spark, data_dir):
    customers = common.raw_customers(spark, data_dir).select("internal_customer_id", "email")
    return dense_index(customers, ["internal_customer_id"]).select("internal_customer_id", "email", "idx")
