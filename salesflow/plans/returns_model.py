"""A return classifier trained on sale-time facts, and its inference log.

Features use only what is known when the sale happens (channel, payment,
quantity, price, category, store, hour and weekday); the order status is the
label and nothing derived from it is a feature.  The model is Spark ML
logistic regression, trained on the earliest 75% of days and evaluated on
the rest; every clean line is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.time import utc_day
from salesflow.plans.dashboards import top_level_category
from salesflow.plans.facts import RETURN_STATUS

MODEL_ID = "devolucion_logreg_v1"
CATEGORICAL = ["sales_channel", "payment_method", "payment_brand", "category_top", "store_name", "sale_hour", "sale_weekday"]
NUMERIC = ["quantity_f", "unit_price_f"]


def _level(col):
    """A categorical level: missing or empty text becomes '?'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit("?")).otherwise(c)


def features(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        "order_ts",
        F.when(F.col("order_status") == RETURN_STATUS, 1).otherwise(0).cast("int").alias("label"),
        _level("sales_channel").alias("sales_channel"),
        _level("payment_method").alias("payment_method"),
        _level("payment_brand").alias("payment_brand"),
        _level(top_level_category()).alias("category_top"),
        _level("store_name").alias("store_name"),
        _level(F.hour("order_ts").cast("string")).alias("sale_hour"),
        _level(F.dayofweek("order_ts").cast("string")).alias("sale_weekday"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(1.0)).alias("quantity_f"),
        F.coalesce(F.log1p(F.col("unit_price").cast("double")), F.lit(0.0)).alias("unit_price_f"),
    )


def split_by_days(feats: DataFrame, train_share: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Training rows: sale day in the earliest ``train_share`` of the period's days; evaluation: the rest."""
    days = feats.filter(F.col("order_ts").isNotNull()).select(utc_day("order_ts").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    bounds = days.select(
        F.date_add("lo", F.floor((F.datediff("hi", "lo") + 1) * F.lit(train_share)).cast("int")).alias("__cut")
    )
    # ``bounds`` is a single row.
    tagged = feats.crossJoin(F.broadcast(bounds))
    timed = F.col("order_ts").isNotNull()
    train = tagged.filter(timed & (utc_day("order_ts") < F.col("__cut"))).drop("__cut")
    test = tagged.filter(timed & (utc_day("order_ts") >= F.col("__cut"))).drop("__cut")
    return train, test


def build_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def train(feats: DataFrame) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on the training days of a feature table (see ``features``).

    Returns the model, its decision threshold and the evaluation rows.
    """
    train_rows, test_rows = split_by_days(feats)
    model = build_pipeline().fit(train_rows)
    scored = model.transform(train_rows).select("label", vector_to_array("probability")[1].alias("score"))
    # The threshold that maximizes F1 on training rows, from a 100-bin score histogram.
    hist = scored.groupBy(F.floor(F.col("score") * 100).alias("b")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    best = _best_threshold(hist)
    return model, best, test_rows


def _best_threshold(hist: DataFrame) -> float:
    from pyspark.sql import Window

    w = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total_pos = F.sum("pos").over(Window.partitionBy())
    # One row per score bin: at most 101 rows.
    cand = hist.select(
        "b",
        F.sum("pos").over(w).alias("tp"),
        F.sum("n").over(w).alias("pred"),
        total_pos.alias("actual"),
    ).select("b", (2 * F.col("tp") / (F.col("pred") + F.col("actual"))).alias("f1"))
    row = cand.orderBy(F.col("f1").desc(), F.col("b").desc()).first()
    return 0.5 if row is None else float(row["b"]) / 100.0


def score(model: PipelineModel, feats: DataFrame, threshold: float) -> DataFrame:
    scored = model.transform(feats)
    p = vector_to_array("probability")[1]
    return scored.select(
        "order_id", "order_ts", F.lit(MODEL_ID).alias("model_id"), "label",
        p.alias("prediction_score"),
        F.when(p >= F.lit(threshold), 1).otherwise(0).cast("int").alias("prediction_label"),
    )


def area_under_roc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="prediction_score", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("label").cast("double")))
