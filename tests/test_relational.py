"""Indexing and joins: the scalable forms equal the plain definitions."""

from pyspark.sql import functions as F

from salesflow.operators.relational import dense_index, enrich, fan_out, sample_dimension


def test_dense_index_laws(spark):
    # Many equal keys (a hot key), NULL keys and exact repeats.
    rows = [("k5", i) for i in range(40)] + [(None, 1), (None, 2), ("a", 3), ("a", 3), ("z", 9), ("b", 0)]
    df = spark.createDataFrame(rows, "key string, v int")
    out = dense_index(df, ["key"], num_partitions=5).collect()
    idx = sorted(r.idx for r in out)
    assert idx == list(range(len(rows)))
    by_key = {}
    for r in out:
        by_key.setdefault(r.key, []).append(r.idx)
    order = [None, "a", "b", "k5", "z"]
    start = 0
    for k in order:
        n = len(by_key[k])
        assert sorted(by_key[k]) == list(range(start, start + n))
        start += n


def test_enrich_equals_left_join(spark):
    facts = spark.createDataFrame(
        [(i, "hot" if i % 3 else ("x" if i % 2 else None)) for i in range(60)], "id int, k string"
    )
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("x", 3), (None, 4), ("unused", 5)], "dk string, val int")
    plain = facts.join(dim, facts.k == dim.dk, "left").select("id", "k", "dk", "val")
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(enrich(facts, dim, "k", "dk").collect(), key=key) == sorted(plain.collect(), key=key)


def test_fan_out_counts(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    out = fan_out(df, 7, "c")
    assert out.count() == 21
    assert sorted(r.c for r in out.filter(F.col("k").isNull()).collect()) == list(range(7))


def test_sample_dimension_picks_by_index(spark):
    rows = spark.range(5).withColumn("u", F.col("id") / F.lit(5.0))
    dim = spark.createDataFrame([("c",), ("a",), ("b",), ("e",), ("d",)], "name string")
    got = sample_dimension(rows, F.col("u"), dim, ["name"]).orderBy("id").collect()
    assert [r.name for r in got] == ["a", "b", "c", "d", "e"]
    empty = dim.filter(F.lit(False))
    assert sample_dimension(rows, F.col("u"), empty, ["name"]).count() == 0


def test_dense_index_beyond_the_range_sample(spark):
    df = spark.range(400_000).selectExpr("CAST(hash(id) % 90000 AS STRING) AS key", "repeat('x', 20) AS other").repartition(6)
    out = dense_index(df, ["key"], num_partitions=9)
    low, high, distinct, rows = out.selectExpr("min(idx)", "max(idx)", "count(DISTINCT idx)", "count(*)").first()
    assert (low, high, distinct, rows) == (0, 399_999, 400_000, 400_000)
