"""Apply app order submissions as they stream in.

The stored table is a folder of ``_epoch`` partitions: the initial stored
rows, then the rows each micro-batch inserted.  A micro-batch conforms its
submissions, keeps the earliest per order id, drops ids already stored and
appends the rest under its epoch; an epoch that already committed is
skipped, so a restart never inserts twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesflow.sources import app_orders
from salesflow.sources.schemas import APP_ORDER_COLUMNS, APP_REQUEST_SCHEMA
from salesflow.sources.tables import publish

EPOCH = "_epoch"
SEED_EPOCH = -1


def seed_store(stored: DataFrame, target: str) -> None:
    publish(stored.select(*APP_ORDER_COLUMNS), f"{target}/{EPOCH}={SEED_EPOCH}")


def read_store(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*APP_ORDER_COLUMNS)


def capture_stream(
    spark: SparkSession,
    requests_path: str,
    target: str,
    checkpoint: str,
    max_files: int | None = 1,
    continuous: bool = False,
    interval: str = "5 seconds",
):
    """Start the capture stream over submissions landing in ``requests_path``."""
    reader = spark.readStream.schema(APP_REQUEST_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    requests = reader.parquet(requests_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        new = app_orders.insert_if_absent(read_store(s, target), app_orders.conform_requests(batch))
        publish(new, f"{target}/{EPOCH}={epoch}")

    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.queryName(f"app_capture_{uuid.uuid4().hex[:8]}")
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()
