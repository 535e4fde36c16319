"""Model training and scoring jobs."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import apply_per_buyer, load_companies, load_payments
from paysift.models import anomaly, classifier
from paysift.operators.behaviour import transaction_frequency_metrics
from paysift.session import run_concurrently
from paysift.sources.workspace import checkpoint, resolve_output_folder, staged

log = logging.getLogger(__name__)


def fraud_company_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on older companies and score all companies. Save the model and its holdout metrics on the newer ones."""
    output = resolve_output_folder(spark, output_dir, "classifier")
    features = checkpoint(_load_company_features(spark, data_dir))
    model = classifier.train(features)
    scores = classifier.score(model, features)
    tasks = {
        "model": lambda: model.write()
        .overwrite()
        .save((output / "fraud_company_model").path),
        "quality": lambda: classifier.evaluate_holdout(scores),
    }
    metrics_json = json.dumps(run_concurrently(spark, tasks)["quality"])
    log.info("Quality outside training: %s", metrics_json)
    (output / "fraud_company_quality.json").write_text(metrics_json)
    return scores


def score_companies(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score every company with a saved ``fraud_company_model``, without retraining."""
    return classifier.score(
        PipelineModel.load(str(model_dir)), _load_company_features(spark, data_dir)
    )


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a baseline model of payment behaviour, then save the model and each payment's anomaly score."""
    output = resolve_output_folder(spark, output_dir, "anomalies")
    with staged(
        apply_per_buyer(spark, data_dir, transaction_frequency_metrics)
    ) as metrics:
        features = anomaly.build_payment_features(metrics)
        model = anomaly.BaselineModel.fit(features)
        (output / "normal_behaviour.json").write_text(model.to_json())
        return (output / "payment_anomaly_scores.parquet").write(model.score(features))


def _load_company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.build_company_features(
        load_payments(spark, data_dir), load_companies(spark, data_dir)
    )
