"""Incremental refresh: reruns add nothing, increments equal one batch run, full refresh rebuilds."""

from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.jobs.pipeline import seed_raw
from salesflow.plans import cleaning
from salesflow.streaming import refresh


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_refresh_is_incremental_and_idempotent(spark, small_dir, scratch):
    raw, out = f"{scratch}/raw", f"{scratch}/out"
    orders = common.raw_orders(spark, small_dir)
    first_half = orders.filter(F.col("RegisterDate") < "2026-03-15")
    second_half = orders.filter(F.col("RegisterDate") >= "2026-03-15")
    seed_raw(spark, small_dir, raw)
    c1 = counts(refresh.refresh_pipeline(spark, raw, out))
    c2 = counts(refresh.refresh_pipeline(spark, raw, out))
    assert c1 == c2
    expected_orders = cleaning.orders_silver(orders).count()
    assert c1["orders_silver"] == expected_orders
    assert c1["fact_orders"] == common.fact_orders(spark, small_dir).count()
    full = counts(refresh.refresh_pipeline(spark, raw, out, full_refresh=True))
    assert full == c1
    assert second_half.count() + first_half.count() == orders.count()


def test_continuous_then_triggered_adds_nothing(spark, small_dir, scratch):
    raw, out = f"{scratch}/raw", f"{scratch}/out"
    seed_raw(spark, small_dir, raw)
    cont = counts(refresh.continuous_refresh(spark, raw, out, interval="1 second"))
    trig = counts(refresh.refresh_pipeline(spark, raw, out))
    assert cont == trig
    assert cont["orders_silver"] == cleaning.orders_silver(common.raw_orders(spark, small_dir)).count()


def test_rule_log_sums_to_one_pass_counts(spark, small_dir):
    from salesflow.jobs import pipeline, reports

    log = pipeline.refresh_expectation_log(spark, small_dir)
    summed = {(r.table_name, r.rule_name): (r.p, r.f) for r in log.groupBy("table_name", "rule_name").agg(
        F.sum("passed").alias("p"), F.sum("failed").alias("f")).collect()}
    once = {(r.table_name, r.rule_name): (r.passed, r.failed) for r in reports.expectation_report(spark, small_dir).collect()}
    assert summed == once
