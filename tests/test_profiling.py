"""Profiles, quantiles and drift statistics against numpy brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from salesflow.operators import profiling
from salesflow.session import stored
from salesflow.plans import monitoring


def brute_numeric(cur, prev):
    lo, hi = min(cur + prev), max(cur + prev)
    step = (hi - lo) / 10
    def bins(vals):
        return [0 if step == 0 else min(9, math.floor((v - lo) / step)) for v in vals]
    p = np.bincount(bins(cur), minlength=10) / len(cur)
    q = np.bincount(bins(prev), minlength=10) / len(prev)
    P, Q = np.cumsum(p), np.cumsum(q)
    pf, qf = np.maximum(p, 1e-6), np.maximum(q, 1e-6)
    return float(np.max(np.abs(P - Q))), float(np.sum(np.abs(P - Q)) * step), float(np.sum((pf - qf) * np.log(pf / qf)))


def brute_categorical(cur, prev):
    cats = sorted(set(cur) | set(prev))
    c = np.array([cur.count(x) for x in cats], float)
    d = np.array([prev.count(x) for x in cats], float)
    n1, n2 = c.sum(), d.sum()
    e1, e2 = n1 * (c + d) / (n1 + n2), n2 * (c + d) / (n1 + n2)
    chi = float(np.sum((c - e1) ** 2 / e1 + (d - e2) ** 2 / e2))
    p, q = c / n1, d / n2
    m = (p + q) / 2
    def kl(a):
        return sum(x * math.log2(x / y) for x, y in zip(a, m) if x > 0)
    return chi, float(np.sum(np.abs(p - q)) / 2), math.sqrt((kl(p) + kl(q)) / 2)


def test_numeric_drift_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    cur = list(rng.normal(10, 2, 50))
    prev = list(rng.normal(11, 3, 40))
    rows = [(None, 1, float(v)) for v in cur] + [(None, 0, float(v)) for v in prev] + [("s", 1, 5.0), ("s", 0, 5.0)]
    df = spark.createDataFrame(rows, "g string, w int, v double")
    got = {r.g: r for r in profiling.numeric_drift(df, ["g"], "w", lambda s: s - 1, lambda s: s + 1).collect()}
    ks, wass, psi = brute_numeric(cur, prev)
    assert math.isclose(got[None].ks, ks, abs_tol=1e-9)
    assert math.isclose(got[None].wasserstein, wass, rel_tol=1e-9)
    assert math.isclose(got[None].psi, psi, rel_tol=1e-9)
    assert got["s"].ks == 0 and got["s"].wasserstein == 0 and got["s"].psi == 0


def test_categorical_drift_matches_brute_force(spark):
    cur = list("aaabbc")
    prev = list("abbbdd")
    rows = [(None, 1, v) for v in cur] + [(None, 0, v) for v in prev]
    df = spark.createDataFrame(rows, "g string, w int, v string")
    got = profiling.categorical_drift(df, ["g"], "w", lambda s: s - 1).collect()
    assert len(got) == 1
    chi, tv, js = brute_categorical(cur, prev)
    assert math.isclose(got[0].chi_square, chi, rel_tol=1e-9)
    assert math.isclose(got[0].total_variation, tv, rel_tol=1e-9)
    assert math.isclose(got[0].js_distance, js, rel_tol=1e-9)


def test_identical_windows_have_no_drift(spark):
    rows = [(w, float(v), str(v % 3)) for w in (0, 1) for v in range(20)]
    df = spark.createDataFrame(rows, "w int, v double, c string")
    num = profiling.numeric_drift(df.select(F.lit("x").alias("g"), "w", "v"), ["g"], "w", lambda s: s - 1, lambda s: s + 1).first()
    cat = profiling.categorical_drift(df.select(F.lit("x").alias("g"), "w", F.col("c").alias("v")), ["g"], "w", lambda s: s - 1).first()
    assert (num.ks, num.wasserstein, num.psi) == (0.0, 0.0, 0.0)
    assert cat.chi_square == 0.0 and cat.total_variation == 0.0 and cat.js_distance == 0.0


def test_exact_quantiles_are_linear_interpolation(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.01, 0.25, 0.5, 0.99]
    got = {r.p: r.value for r in profiling.exact_quantiles(df, ["x"], probs).collect()}
    expected = np.percentile([v for v in vals if v is not None], [p * 100 for p in probs], method="linear")
    for p, e in zip(probs, expected):
        assert math.isclose(got[p], e, rel_tol=1e-12)


def test_classification_quality(spark):
    rows = [("m", "all", None, 0, 0, 80), ("m", "all", None, 1, 1, 15), ("m", "all", None, 1, 0, 5)]
    conf = spark.createDataFrame(rows, "model_id string, granularity string, window_start timestamp, label int, prediction_label int, n long")
    got = {(r.metric, r["class"]): r.value for r in monitoring.classification_quality(conf).collect()}
    assert math.isclose(got[("accuracy", None)], 0.95)
    assert got[("precision", "1")] == 1.0
    assert math.isclose(got[("recall", "1")], 0.75)
    assert math.isclose(got[("recall", "0")], 1.0)
    assert math.isclose(got[("f1", "macro")], (2 * 0.75 / 1.75 + 2 * (80 / 85) / (1 + 80 / 85)) / 2)
    assert math.isclose(got[("recall", "weighted")], (1.0 * 80 + 0.75 * 20) / 100)


def test_exact_quantiles_with_repeats_and_many_partitions(spark):
    rng = np.random.default_rng(7)
    a = [float(x) for x in rng.integers(0, 50, 997)]
    b = [float(x) for x in rng.normal(0, 1, 13)]
    df = spark.createDataFrame([(x, b[i % len(b)] if i < len(b) else None) for i, x in enumerate(a)], "a double, b double")
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    got = {(r.column_name, r.p): r.value for r in profiling.exact_quantiles(df.repartition(5), ["a", "b"], probs).collect()}
    for name, vals in (("a", a), ("b", b)):
        expected = np.percentile(vals, [p * 100 for p in probs], method="linear")
        for p, e in zip(probs, expected):
            assert math.isclose(got[(name, p)], e, rel_tol=1e-12, abs_tol=1e-12)
    empty = profiling.exact_quantiles(df.filter(F.lit(False)), ["a"], [0.5]).collect()
    assert empty[0].value is None


def test_frequent_items_exact_top_k(spark):
    import collections

    rng = np.random.default_rng(3)
    vals = [str(int(x)) for x in rng.zipf(1.3, 3000) % 400] + [None] * 50
    df = spark.createDataFrame([(v, v) for v in vals], "x string, y string")
    got = profiling.frequent_items(df, ["x"], k=10).orderBy("rank").collect()
    counts = collections.Counter(v for v in vals if v is not None)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.value, r["count"]) for r in got] == expected
    assert [r.rank for r in got] == list(range(1, 11))
    assert math.isclose(got[0].share, expected[0][1] / len(vals))


def test_counts_of_all_values_are_not_broadcast(spark, capsys):
    rows = [("store", day, value) for day in (1, 2) for value in ("a", "b")]
    values = stored(spark.createDataFrame(rows, "column_name string, day int, v string"), "values")
    profiling.categorical_drift(values, ["column_name"], "day", lambda day: day - 1).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") >= 2
