"""Captured app orders: keyed inserts are idempotent and the batch report adds up."""

from datetime import datetime

from pyspark.sql import functions as F

from salesflow.jobs import app, common, reports
from salesflow.sources import app_orders
from salesflow.sources.schemas import APP_ORDER_COLUMNS, APP_REQUEST_SCHEMA


def requests_df(spark, rows):
    # Submissions made up for the test: repeated ids, a NULL id, an id with a leading space.
    full = []
    for rid, batch, oid, qty, price in rows:
        full.append((rid, batch, datetime(2026, 3, 2, 0, rid), oid, "a@x.example", "S", "offline", "I1",
                     "Jabón", "Baño", qty, price, "10.00", "TARJETA", "Venta", None))
    return spark.createDataFrame(full, APP_REQUEST_SCHEMA)


def test_capture_keeps_stored_and_first_submission(spark):
    stored = spark.createDataFrame(
        [("APP-1", datetime(2026, 3, 1), None, None, None, None, None, None, 1, None, None, None, None, "app")],
        "order_id string, order_ts timestamp, email string, store_name string, sales_channel string, item string, "
        "item_name string, item_category string, quantity int, unit_price decimal(12,2), order_amount decimal(14,2), "
        "payment_method string, order_status string, source string",
    )
    req = requests_df(spark, [
        (1, 1, "APP-1", "2", "5.00"), (2, 1, "APP-2", "dos", "5,00"), (3, 1, "APP-2", "3", "6.00"),
        (4, 2, None, "1", "1.00"), (5, 2, " APP-2", " 4 ", "7.005"), (6, 3, "APP-3", "2.0", ""),
    ])
    incoming = app_orders.conform_requests(req)
    once = app_orders.capture(stored, incoming)
    twice = app_orders.capture(once, incoming)
    rows = {r.order_id: r for r in once.collect()}
    assert sorted(rows) == [" APP-2", "APP-1", "APP-2", "APP-3"]
    assert rows["APP-1"].quantity == 1
    assert rows["APP-2"].quantity is None and rows["APP-2"].unit_price is None
    assert rows[" APP-2"].quantity == 4 and str(rows[" APP-2"].unit_price) == "7.01"
    assert rows["APP-3"].source == "app"
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0

    report = {r.batch_id: r for r in app_orders.capture_report(stored, req).collect()}
    assert (report[1].already_stored, report[1].inserted, report[1].repeated_in_batch) == (1, 1, 1)
    assert (report[2].rejected, report[2].inserted) == (1, 1)
    for r in report.values():
        assert r.requests == r.rejected + r.already_stored + r.repeated_in_batch + r.inserted


def test_capture_over_given_tables_keeps_keys_unique(spark, odd_dir):
    stored = common.load(spark, odd_dir, "app_orders")
    incoming = app_orders.conform_requests(common.load(spark, odd_dir, "app_order_requests"))
    out = app_orders.capture(stored, incoming)
    assert out.count() == out.select("order_id").distinct().count()
    assert stored.select(*APP_ORDER_COLUMNS).exceptAll(out).count() == 0
    report = app_orders.capture_report(stored, common.load(spark, odd_dir, "app_order_requests"))
    totals = report.agg(F.sum("inserted")).first()[0]
    assert totals == out.count() - stored.count()


def test_key_ranges_tile_all_keys(spark, odd_dir):
    keys = [f"APP-{i:04}" for i in range(300)] + ["", "it's", "zz", None, None, "ñ", "APP-0007"]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "order_id string, n int").repartition(4)
    ranges = app_orders.key_ranges(table, "order_id", 6)
    assert len(ranges) == 6 and ranges[0][0] is None and ranges[-1][1] is None
    sizes = [table.filter(app_orders.in_range("order_id", low, high)).count() for low, high in ranges]
    assert sum(sizes) == len(keys) and max(sizes) < 2 * len(keys) / 6
    assert app_orders.read_in_ranges(table, "order_id", ranges).exceptAll(table).isEmpty()
    assert app_orders.key_ranges(table.limit(0), "order_id", 6) == [(None, None)]
    stored = common.load(spark, odd_dir, "app_orders").select(*APP_ORDER_COLUMNS)
    for result in (app.sync_app_orders(spark, odd_dir),):
        assert result.exceptAll(stored).isEmpty() and stored.exceptAll(result).isEmpty()


def test_rejected_requests_are_counted_beside_the_result(spark, odd_dir):
    requests = common.load(spark, odd_dir, "app_order_requests")
    conformed = app.conform_app_order_requests(spark, odd_dir)
    folder = conformed.inputFiles()[0].rpartition("/")[0].rpartition("/")[0]
    rejected = spark.read.parquet(f"{folder}/rejected").first()[0]
    assert rejected == requests.filter("order_id IS NULL").count() > 0 and conformed.count() + rejected == requests.count()


def test_current_line_versions(spark, odd_dir):
    found = {r["order"]: r for r in reports.upsert_order_line_versions(spark, odd_dir).collect()}
    best = {}
    for r in common.raw_orders(spark, odd_dir).filter("`order` IS NOT NULL").collect():
        best.setdefault(r["order"], []).append(r)
    assert found.keys() == best.keys()
    for key, rows in best.items():
        rank = lambda r: (r["UpdateDate"] or "", r["IUD"] == "U")
        assert found[key] in [r for r in rows if rank(r) == max(map(rank, rows))]
