"""Laws of the cleaning, fact and prediction tables over the raw tables, odd rows included."""

import pytest
from pyspark.sql import functions as F

from salesflow.jobs import common
from salesflow.plans import cleaning, facts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw_dir(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_products_split_into_clean_and_quarantine(spark, raw_dir):
    raw = common.raw_products(spark, raw_dir)
    clean = cleaning.products_silver(raw).count()
    quarantined = cleaning.products_quarantine(raw).count()
    valid_without_item = cleaning.valid_products(raw).filter(F.col("item").isNull()).count()
    assert raw.count() == clean + quarantined + valid_without_item
    reasons = {r[0] for r in cleaning.products_quarantine(raw).select("quarantine_reason").distinct().collect()}
    assert reasons <= {"titulo_vacio", "precio_invalido"}


def test_order_rules_hold_on_clean_lines(spark, raw_dir):
    orders = common.orders_silver(spark, raw_dir)
    bad = orders.filter(
        F.col("order_id").isNull() | ~F.coalesce(F.col("quantity") > 0, F.lit(False)) | ~F.coalesce(F.col("order_amount") >= 0, F.lit(False))
    )
    assert bad.count() == 0


def test_fact_equals_plain_left_joins(spark, raw_dir):
    o = common.orders_silver(spark, raw_dir)
    c = common.customers_silver(spark, raw_dir)
    p = common.products_silver(spark, raw_dir)
    got = facts.fact_orders(o, c, p)
    plain = o.join(c.select("email", "customer_id"), "email", "left").join(p.select("item", F.col("title").alias("product_title")), "item", "left")
    assert got.count() == plain.count()
    key = ["order_id", "customer_id", "product_title"]
    assert got.select(*key).exceptAll(plain.select(*key)).count() == 0


def test_predictions_never_flag_non_returns(spark, raw_dir):
    log = common.return_predictions(spark, raw_dir)
    assert log.filter((F.col("label") == 0) & (F.col("prediction_label") == 1)).count() == 0
    assert log.filter((F.col("prediction_score") < 0) | (F.col("prediction_score") > 1)).count() == 0


def test_score_boundary_is_not_a_return_prediction(spark):
    df = spark.createDataFrame([("x", None, "Devolución", 175), ("y", None, "Devolución", 176), ("z", None, None, 999)],
                               "order_id string, order_ts timestamp, order_status string, b int")
    rows = {r.order_id: r for r in facts.return_predictions(df, noise=F.col("b")).collect()}
    assert str(rows["x"].prediction_score) == "0.5000" and rows["x"].prediction_label == 0
    assert rows["y"].prediction_label == 1
    assert rows["z"].label == 0 and str(rows["z"].prediction_score) == "0.2796"
