"""Fact monitors against one plain aggregation per column, window and slice."""

import math

import pytest
from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.plans import monitoring as m


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fact(request, spark, data_root):
    return common.fact_orders(spark, f"{data_root}/{request.param}").cache()


COLUMNS = ("order_amount", "quantity", "payment_method")


def plain_profile(fact, granularity, key):
    """Spark's own statistics over the fact rows, with no counting beforehand."""
    measures = []
    for c in COLUMNS:
        number = F.col(c).cast("double") if c in m.FACT_NUMERIC else F.lit(None).cast("double")
        measures.append(F.array(*[x.cast("double") for x in (
            F.count("*"), F.count_if(F.col(c).isNull()), F.count_distinct(F.col(c).cast("string")),
            F.min(number), F.max(number), F.avg(number), F.stddev_samp(number))]).alias(c))
    value = F.expr(key).cast("string") if key else F.lit(None).cast("string")
    grouped = fact.filter("order_timestamp IS NOT NULL").groupBy(
        m.window_start("order_timestamp", granularity).alias("w"), value.alias("s")).agg(*measures)
    return {(c, granularity, key, r["w"], r["s"]): r[c] for r in grouped.collect() for c in COLUMNS}


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def check(profile, fact, keys):
    got = {}
    for r in profile.filter(F.col("column_name").isin(*COLUMNS)).collect():
        part = (r["slice_key"], r["window_start"], r["slice_value"]) if "slice_key" in r else (None, r["window_start"], None)
        got[(r["column_name"], r["granularity"], *part)] = [r[name] for name in m.PROFILE_MEASURES]
    want = {}
    for granularity in m.GRANULARITIES:
        for key in keys:
            want |= plain_profile(fact, granularity, key)
    assert want and got.keys() == want.keys()
    assert [k for k in want if not all(map(same, got[k], want[k]))] == []


def test_time_series_profile(fact):
    check(m.profile_time_series(fact), fact, [None])


def test_slice_profile(fact):
    check(m.profile_slices(fact), fact, [None, *m.SLICE_COLUMNS])


def test_expression_slices(fact):
    check(m.profile_slices(fact, slices=m.SLICE_EXPRESSIONS, overall=False), fact, m.SLICE_EXPRESSIONS)


def test_summary_drift_is_the_change_between_neighbouring_windows(fact):
    found = m.profile_slices(fact).cache()
    count = {(*(r[k] for k in (*m.SLICE_KEYS, "column_name")), r["window_start"].timestamp()): r["row_count"] for r in found.collect()}
    drift = m.drift_summary(found).collect()
    assert drift
    for r in drift:
        key, now = tuple(r[k] for k in (*m.SLICE_KEYS, "column_name")), r["window_start"].timestamp()
        before = now - m.GRANULARITY_SECONDS[r["granularity"]]
        assert r["count_delta"] == count[(*key, now)] - count[(*key, before)]
