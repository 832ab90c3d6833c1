"""Orders typed into the store app: conforming, keyed capture and the lake copy.

The stored table has one row per ``order_id``.  Capturing never modifies a
stored row: for a new key, the earliest submission (smallest request id)
wins, and replaying the same submissions adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.casting import safe_decimal, safe_int
from salesflow.operators.relational import enrich
from salesflow.plans.facts import clean_app_orders, fact_orders
from salesflow.sources.schemas import APP_ORDER_COLUMNS, BATCH_COLUMN, EPOCH_COLUMN
from salesflow.sources.tables import publish, table_exists

DEFAULT_SOURCE = "app"


def conform_requests(requests: DataFrame) -> DataFrame:
    """Cast submissions to the stored order schema; drop those without a key.

    No trimming: ' APP-1' and 'APP-1' are different keys.  The amount is kept
    as typed, not recomputed.  A missing source becomes 'app'.
    """
    return requests.filter(F.col("order_id").isNotNull()).select(
        F.col("request_id").cast("long"),
        "order_id",
        F.col("received_at").alias("order_ts"),
        "email", "store_name", "sales_channel", "item", "item_name", "item_category",
        safe_int("quantity").alias("quantity"),
        safe_decimal("unit_price", 12, 2).alias("unit_price"),
        safe_decimal("order_amount", 14, 2).alias("order_amount"),
        "payment_method", "order_status",
        F.coalesce(F.col("source"), F.lit(DEFAULT_SOURCE)).alias("source"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count_if(F.col("order_id").isNull()).alias("rejected"))


def first_per_key(incoming: DataFrame, key: str, order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` per key.

    ``min_by`` combines partially in every task, so a key submitted very
    many times never gathers its rows in one place.
    """
    cols = [c for c in incoming.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    return incoming.groupBy(key).agg(F.min_by(row, F.col(order_by)).alias("__row")).select(
        key, *[F.col("__row").getField(c).alias(c) for c in cols]
    )


def insert_if_absent(stored: DataFrame, incoming: DataFrame, key: str = "order_id", order_by: str = "request_id") -> DataFrame:
    """Rows to add: for each key not yet stored, the first incoming row (without ``order_by``)."""
    first = first_per_key(incoming, key, order_by)
    new = first.join(stored.select(key).distinct(), key, "left_anti")
    return new.select(*APP_ORDER_COLUMNS)


def capture(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The stored table after capturing ``incoming``: stored rows unchanged plus new keys."""
    if stored is None:
        return first_per_key(incoming, "order_id", "request_id").select(*APP_ORDER_COLUMNS)
    return stored.select(*APP_ORDER_COLUMNS).unionByName(insert_if_absent(stored, incoming))


def capture_report(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Per insert batch: requests, rejected, already stored, repeated in batch, inserted.

    Batches are applied in ``batch_id`` order and requests within a batch in
    ``request_id`` order.  Per key, the first batch and the first request in
    it are found by aggregation; each request is then classified against
    them with no per-batch loop.
    """
    keyed = requests.filter(F.col("order_id").isNotNull())
    firsts = keyed.groupBy(F.col("order_id").alias("__k")).agg(
        F.min_by(F.struct("batch_id", "request_id"), F.struct("batch_id", "request_id")).alias("__first")
    ).select("__k", F.col("__first.batch_id").alias("__first_batch"), F.col("__first.request_id").alias("__first_request"))
    in_store = stored.select(F.col("order_id").alias("__s")).distinct().withColumn("__stored", F.lit(True))
    classified = enrich(keyed, firsts, "order_id", "__k")
    classified = enrich(classified, in_store, "order_id", "__s")
    status = (
        F.when(F.col("__stored"), "already_stored")
        .when(F.col("batch_id") > F.col("__first_batch"), "already_stored")
        .when(F.col("request_id") == F.col("__first_request"), "inserted")
        .otherwise("repeated_in_batch")
    )
    per_status = classified.select("batch_id", status.alias("status"))
    rejected = requests.filter(F.col("order_id").isNull()).select("batch_id", F.lit("rejected").alias("status"))
    every = requests.select("batch_id").distinct()
    counts = per_status.unionByName(rejected).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "already_stored").alias("already_stored"),
        F.count_if(F.col("status") == "repeated_in_batch").alias("repeated_in_batch"),
        F.count_if(F.col("status") == "inserted").alias("inserted"),
    )
    return every.join(counts, "batch_id", "left").fillna(0).orderBy("batch_id")


def key_ranges(keys: DataFrame, key: str, ranges: int, sample: int = 20_000) -> list[tuple[str | None, str | None]]:
    """About equally filled ranges ``(low, high)`` of a text key, which tile all keys: low <= key < high.

    The bounds are quantiles of a random sample of at most about ``sample`` keys,
    so they fit keys of any form.  The first range has no lower end and the last
    no upper one; few distinct keys make fewer ranges.
    """
    present = keys.select(key).filter(F.col(key).isNotNull())
    share = min(1.0, sample / max(present.count(), 1))
    drawn = sorted(r[0] for r in (present if share == 1.0 else present.sample(share, seed=1)).collect())
    bounds = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)} - set(drawn[:1])) if drawn else []
    return list(zip([None, *bounds], [*bounds, None]))


def in_range(key: str, low: str | None, high: str | None) -> str:
    """The SQL condition of one key range; rows without a key belong to the first."""
    quoted = lambda value: "'" + value.replace("'", "''") + "'"
    parts = ([f"{key} >= {quoted(low)}"] if low is not None else []) + ([f"{key} < {quoted(high)}"] if high is not None else [])
    condition = " AND ".join(parts) or "1 = 1"
    return condition if low is not None else f"({condition} OR {key} IS NULL)"


def read_in_ranges(table: DataFrame, key: str, ranges: list[tuple[str | None, str | None]]) -> DataFrame:
    """A stored table read range by range, each with its own filter that reaches the scan."""
    return reduce(DataFrame.unionByName, [table.filter(in_range(key, low, high)) for low, high in ranges])


def read_operational_table(
    spark: SparkSession, url: str, table: str, key: str, ranges: list[tuple[str | None, str | None]], properties: dict[str, str] | None = None
) -> DataFrame:
    """The same over JDBC: one connection and one partition per key range."""
    return spark.read.jdbc(url, table, predicates=[in_range(key, low, high) for low, high in ranges], properties=properties or {})


def rows_to_sync(source: DataFrame, target: DataFrame | None, key: str = "order_id") -> DataFrame:
    """Source rows whose key the lake copy does not have yet; copied rows never change."""
    src = source.select(*APP_ORDER_COLUMNS)
    if target is None:
        return src
    return src.join(target.select(key).distinct(), key, "left_anti")


def load_app_facts(app_orders: DataFrame, customers: DataFrame, products: DataFrame, fact_table: str) -> bool:
    """Add captured orders to the fact table that sales reports read; True if any were new.

    An order is added once, with all its matching customers and products, and is
    not revised later.  Each load is a folder that appears when complete, numbered
    downwards from -1, while the refresh of the order lines counts upwards.
    """
    spark = app_orders.sparkSession
    orders, load, batched = clean_app_orders(app_orders), -1, False
    if table_exists(spark, fact_table):
        present = spark.read.parquet(fact_table)
        batched = BATCH_COLUMN in present.columns
        loaded = present.filter(F.col(EPOCH_COLUMN) < 0)
        orders = orders.join(loaded.select("order_id").distinct(), "order_id", "left_anti")
        if orders.isEmpty():
            return False
        load = (loaded.agg(F.min(EPOCH_COLUMN)).first()[0] or 0) - 1
    rows = fact_orders(orders, customers, products)
    return publish(rows.withColumn(BATCH_COLUMN, F.lit(None).cast("long")) if batched else rows, f"{fact_table}/{EPOCH_COLUMN}={load}")


# Reference SQL (DuckDB dialect) for the per-batch capture report.
CAPTURE_REPORT_SQL = """
WITH r AS (SELECT * FROM app_order_requests),
k AS (SELECT order_id, min(batch_id) AS first_batch FROM r WHERE order_id IS NOT NULL GROUP BY 1),
fr AS (
  SELECT r.order_id, min(r.request_id) AS first_request
  FROM r JOIN k ON r.order_id = k.order_id AND r.batch_id = k.first_batch GROUP BY 1
),
s AS (SELECT DISTINCT order_id FROM app_orders),
c AS (
  SELECT r.batch_id,
         CASE WHEN r.order_id IS NULL THEN 'rejected'
              WHEN s.order_id IS NOT NULL THEN 'already_stored'
              WHEN r.batch_id > k.first_batch THEN 'already_stored'
              WHEN r.request_id = fr.first_request THEN 'inserted'
              ELSE 'repeated_in_batch' END AS status
  FROM r
  LEFT JOIN s ON r.order_id = s.order_id
  LEFT JOIN k ON r.order_id = k.order_id
  LEFT JOIN fr ON r.order_id = fr.order_id
)
SELECT batch_id,
       count(*) AS requests,
       count_if(status = 'rejected') AS rejected,
       count_if(status = 'already_stored') AS already_stored,
       count_if(status = 'repeated_in_batch') AS repeated_in_batch,
       count_if(status = 'inserted') AS inserted
FROM c GROUP BY 1 ORDER BY 1
"""
