"""Streaming aggregates kept up to date across restarts.

No line may be dropped for arriving late, so these aggregates carry no
watermark; their state holds one row per group (hours, defect classes,
confusion cells), which grows with the calendar, not with the data volume.
Each micro-batch writes the complete result under its own epoch folder,
skipped if it already committed, so a replayed batch never writes twice;
readers take the newest epoch, and earlier ones remain as history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.time import hour_start
from salesflow.plans import cleaning
from salesflow.plans.monitoring import confusion_matrix
from salesflow.sources.tables import publish

EPOCH = "_epoch"


def snapshot_writer(target: str):
    """foreachBatch function writing each epoch's complete result once."""

    def write(batch: DataFrame, epoch: int) -> None:
        publish(batch, f"{target}/{EPOCH}={epoch}")

    return write


def run_complete(agg: DataFrame, target: str, checkpoint: str, name: str, continuous: bool = False, interval: str = "5 seconds"):
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(snapshot_writer(target))
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.start()


def latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(target)
    last = df.agg(F.max(EPOCH)).first()[0]
    return df.filter(F.col(EPOCH) == last).drop(EPOCH)


def sales_by_hour_stream(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(F.col("order_timestamp").isNotNull())
        .groupBy(hour_start("order_timestamp").alias("hora"))
        .agg(F.sum("order_amount").alias("ventas"))
    )


def issue_counts_stream(raw_orders: DataFrame) -> DataFrame:
    return cleaning.orders_silver(raw_orders).groupBy("text_issue_type").agg(F.count(F.lit(1)).alias("filas"))


def confusion_counts_stream(log: DataFrame) -> DataFrame:
    return confusion_matrix(log, include_all=False)
