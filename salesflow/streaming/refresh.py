"""Incremental refresh of the six derived tables with Structured Streaming.

Layout below an output root::

    _generations/                 append-only log of table generations
    gen=<g>/<table>/              the derived tables of generation g
    gen=<g>/_checkpoints/<table>  one checkpoint per consumer
    gen=<g>/_expectations/        rule counts per table and micro-batch

Each clean table is one stream over its raw table, written by the Parquet
sink, whose commit log makes every micro-batch appear exactly once; its
checkpoint records what was read, so a stopped refresh resumes where it
stopped and a rerun without new raw rows adds nothing.  The fact table reads
clean orders as a stream and joins each micro-batch to the dimensions as they
stand when the batch runs; a micro-batch is stored under its own epoch folder
and skipped if that folder already committed, so it is written at most once.
A full refresh starts a new generation: fresh outputs and fresh progress,
while earlier generations stay untouched for readers still using them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.quality import Rule, expect_or_drop, expectation_counts
from salesflow.plans import cleaning, facts
from salesflow.sources.schemas import BATCH_COLUMN, BOOKKEEPING, EPOCH_COLUMN, RAW_COLUMNS, string_schema
from salesflow.sources.tables import publish, table_exists, table_path

CLEAN_TABLES = ["customers_silver", "products_silver", "products_quarantine", "orders_silver"]
RULED_TABLES = ["customers_silver", "products_silver", "orders_silver"]
DERIVED_TABLES = CLEAN_TABLES + ["fact_orders", "predicciones_devolucion"]


def current_generation(spark: SparkSession, out_root: str) -> int | None:
    log = f"{out_root}/_generations"
    if not table_exists(spark, log):
        return None
    row = spark.read.parquet(log).agg(F.max("generation")).first()
    return row[0]


def start_generation(spark: SparkSession, out_root: str) -> int:
    g = (current_generation(spark, out_root) or 0) + 1
    spark.createDataFrame([(g,)], "generation int").withColumn("started_at", F.current_timestamp()).write.mode(
        "append"
    ).parquet(f"{out_root}/_generations")
    return g


@dataclass(frozen=True)
class Layout:
    raw: str
    out: str
    generation: int

    @property
    def base(self) -> str:
        return f"{self.out}/gen={self.generation}"

    def table(self, name: str) -> str:
        return f"{self.base}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

    def raw_table(self, name: str) -> str:
        return table_path(self.raw, name)


def layout_for(spark: SparkSession, raw: str, out: str, full_refresh: bool = False) -> Layout:
    g = current_generation(spark, out)
    if g is None or full_refresh:
        g = start_generation(spark, out)
    return Layout(raw, out, g)


def raw_schema(spark: SparkSession, path: str, columns: list[str]) -> T.StructType:
    """All-string schema of a raw table, with ``_batch_id`` when it is stored by load run."""
    batched = BATCH_COLUMN in spark.read.parquet(path).columns
    return string_schema(columns, batch=batched)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Rows appended to a table since this consumer's last run (tracked by its checkpoint)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, continuous: bool, interval: str):
    return writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)


def refresh_table(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    name: str,
    continuous: bool = False,
    interval: str = "5 seconds",
):
    """Append a stream's rows to a Parquet table exactly once; returns the running query."""
    writer = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _trigger(writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}").outputMode("append"), continuous, interval).start()


def _stream_clean(spark: SparkSession, layout: Layout, name: str) -> tuple[DataFrame, list[Rule]]:
    if name == "customers_silver":
        raw = stream_table(spark, layout.raw_table("customers"), raw_schema(spark, layout.raw_table("customers"), RAW_COLUMNS["customers"]))
        return cleaning.project_customers(raw), cleaning.CUSTOMER_RULES
    if name == "products_silver":
        raw = stream_table(spark, layout.raw_table("products"), raw_schema(spark, layout.raw_table("products"), RAW_COLUMNS["products"]))
        return cleaning.valid_products(raw), cleaning.PRODUCT_RULES
    if name == "orders_silver":
        raw = stream_table(spark, layout.raw_table("orders"), raw_schema(spark, layout.raw_table("orders"), RAW_COLUMNS["orders"]))
        return cleaning.project_orders(raw), cleaning.ORDER_RULES
    raise ValueError(name)


def start_clean_table(spark: SparkSession, layout: Layout, name: str, continuous: bool = False, interval: str = "5 seconds"):
    """Start the stream that maintains one clean table."""
    if name == "products_quarantine":
        raw = stream_table(spark, layout.raw_table("products"), raw_schema(spark, layout.raw_table("products"), RAW_COLUMNS["products"]))
        out = cleaning.products_quarantine(raw)
        return refresh_table(out, layout.table(name), layout.checkpoint(name), name, continuous, interval)
    projected, rules = _stream_clean(spark, layout, name)
    out = expect_or_drop(projected, rules)
    return refresh_table(out, layout.table(name), layout.checkpoint(name), name, continuous, interval)


def clean_schema(spark: SparkSession, layout: Layout, name: str = "orders_silver") -> T.StructType:
    """Schema of a clean table, derived from its raw schema so it is known before any row exists."""
    raw = {"orders_silver": "orders", "customers_silver": "customers", "products_silver": "products"}[name]
    schema = raw_schema(spark, layout.raw_table(raw), RAW_COLUMNS[raw])
    empty = spark.createDataFrame([], schema)
    build = {
        "orders_silver": cleaning.orders_silver,
        "customers_silver": cleaning.customers_silver,
        "products_silver": cleaning.products_silver,
    }[name]
    return build(empty).schema


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A derived table as it stands, without bookkeeping columns."""
    df = spark.read.parquet(path)
    return df.drop(*BOOKKEEPING)


def start_fact_table(spark: SparkSession, layout: Layout, continuous: bool = False, interval: str = "5 seconds"):
    """Stream clean orders into the fact table, joining dimensions as they stand per micro-batch."""
    orders_path = layout.table("orders_silver")
    orders = spark.readStream.schema(clean_schema(spark, layout)).parquet(orders_path)
    target = layout.table("fact_orders")
    customers_path, products_path = layout.table("customers_silver"), layout.table("products_silver")

    def write_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        fact = facts.fact_orders(batch, read_table(s, customers_path), read_table(s, products_path))
        if BATCH_COLUMN in fact.columns:
            # In order of load runs, so that a range of them skips most of every file.
            fact = fact.sortWithinPartitions(BATCH_COLUMN)
        publish(fact, f"{target}/{EPOCH_COLUMN}={epoch}")

    writer = orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", layout.checkpoint("fact_orders"))
    return _trigger(writer.queryName(f"fact_orders_{uuid.uuid4().hex[:8]}"), continuous, interval).start()


def start_predictions_table(spark: SparkSession, layout: Layout, continuous: bool = False, interval: str = "5 seconds"):
    orders_path = layout.table("orders_silver")
    orders = spark.readStream.schema(clean_schema(spark, layout)).parquet(orders_path)
    name = "predicciones_devolucion"
    return refresh_table(facts.return_predictions(orders), layout.table(name), layout.checkpoint(name), name, continuous, interval)


def start_rule_log(
    spark: SparkSession, layout: Layout, name: str, run_id: str, continuous: bool = False, interval: str = "5 seconds"
):
    """Start the stream that counts passes and failures of a clean table's rules.

    It has its own progress and stores the counts of a micro-batch once,
    whatever the number of micro-batches and restarts.
    """
    projected, rules = _stream_clean(spark, layout, name)

    def write_batch(batch: DataFrame, epoch: int) -> None:
        counts = expectation_counts(batch, name, rules).drop("table_name").withColumn("run_id", F.lit(run_id))
        publish(counts, f"{layout.base}/_expectations/table_name={name}/batch={epoch}")

    writer = projected.writeStream.foreachBatch(write_batch).option("checkpointLocation", layout.checkpoint(f"{name}_rules"))
    return _trigger(writer.queryName(f"{name}_rules_{uuid.uuid4().hex[:8]}"), continuous, interval).start()


def refresh_pipeline(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    full_refresh: bool = False,
) -> DataFrame:
    """Bring the six derived tables up to date, clean tables first; returns row counts."""
    layout = layout_for(spark, raw_root, out_root, full_refresh)
    bring_up_to_date(spark, layout)
    return table_counts(spark, layout)


def bring_up_to_date(spark: SparkSession, layout: Layout) -> None:
    """Take all new raw rows through the six tables.

    The four clean tables are independent streams and run side by side; the
    fact table and the prediction log start once clean orders and both
    dimensions are complete.
    """
    run_id = uuid.uuid4().hex
    clean = [partial(start_clean_table, spark, layout, name) for name in CLEAN_TABLES]
    clean += [partial(start_rule_log, spark, layout, name, run_id) for name in RULED_TABLES]
    with ThreadPoolExecutor(max_workers=len(clean)) as pool:
        for starts in (clean, [partial(start_fact_table, spark, layout), partial(start_predictions_table, spark, layout)]):
            list(pool.map(lambda start: start().awaitTermination(), starts))


def continuous_refresh(
    spark: SparkSession,
    raw_root: str,
    out_root: str,
    interval: str = "2 seconds",
    until_drained: bool = True,
) -> DataFrame:
    """Refresh the six tables in repeated micro-batches.

    With ``until_drained`` the streams stop once every available raw row has
    gone through all six tables; otherwise they keep running and the caller
    stops them (``spark.streams.active``).  Restarting resumes from the
    checkpoints without loss or repeats.
    """
    layout = layout_for(spark, raw_root, out_root)
    run_id = uuid.uuid4().hex
    clean = [start_clean_table(spark, layout, name, True, interval) for name in CLEAN_TABLES]
    clean += [start_rule_log(spark, layout, name, run_id, True, interval) for name in RULED_TABLES]
    for query in clean:
        query.processAllAvailable()
    downstream = [start_fact_table(spark, layout, True, interval), start_predictions_table(spark, layout, True, interval)]
    if not until_drained:
        return table_counts(spark, layout)
    for query in clean:
        query.processAllAvailable()
    for query in downstream:
        query.processAllAvailable()
    for query in clean + downstream:
        query.stop()
    return table_counts(spark, layout)


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    out = None
    for name in DERIVED_TABLES:
        path = layout.table(name)
        if table_exists(spark, path):
            one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            one = spark.range(1).select(F.lit(0).cast("long").alias("row_count"))
        one = one.select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def current_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    g = current_generation(spark, out_root)
    return read_table(spark, f"{out_root}/gen={g}/{name}")
