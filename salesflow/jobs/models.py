"""Return-model jobs: train the classifier, save it, and write its inference log."""

from __future__ import annotations

from salesflow.jobs import common
from salesflow.plans import returns_model
from salesflow.session import new_run_dir


def train_return_classifier(spark, data_dir):
    common.prepare_session(spark)
    run = new_run_dir(spark, "train_return_classifier")
    # Features are written once: training, threshold search and scoring all
    # read the stored table instead of re-running the cleaning.
    returns_model.features(common.orders_silver(spark, data_dir)).write.parquet(f"{run}/features")
    feats = spark.read.parquet(f"{run}/features")
    model, threshold, _ = returns_model.train(feats)
    model.write().save(f"{run}/model")
    returns_model.score(model, feats, threshold).write.mode("append").parquet(f"{run}/inference_log")
    return spark.read.parquet(f"{run}/inference_log")
