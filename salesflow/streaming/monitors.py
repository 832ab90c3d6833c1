"""Monitors that follow a table as it grows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesflow.plans.monitor_tables import Monitor, refresh_windows


def follow_table(spark: SparkSession, monitor: Monitor, table: str, root: str, continuous: bool = False, interval: str = "1 hour"):
    """Refresh a monitor's metric tables with the rows that ``table`` gained since the last refresh.

    The stream's checkpoint below ``root`` remembers which rows were seen; each
    micro-batch is one refresh, numbered from 1.
    """
    rows = spark.readStream.schema(spark.read.parquet(table).schema).parquet(table)

    def refresh(batch: DataFrame, epoch: int) -> None:
        refresh_windows(monitor, batch, root, epoch + 1)

    writer = rows.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{root}/_checkpoints/{monitor.table}")
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    return writer.queryName(f"monitor_{monitor.table}_{uuid.uuid4().hex[:8]}").start()
