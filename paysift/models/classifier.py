"""Fraud classifier trained on labelled accounts to detect newer accounts with similar behaviour.

Features come from payments, the company type and the phone and email checks. To avoid target leakage, they exclude
fraud flags, blacklist flags and verification statuses of both the company and its counterparties, because those
are set after fraud has been detected.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, log1p, try_divide, when

from paysift import columns as c
from paysift.functions.clock import days_between, start_of_day
from paysift.functions.numeric import as_flag
from paysift.functions.payments import is_off_hours, is_self_payment, uses_promotion
from paysift.operators.parties import unpivot_parties

log = logging.getLogger(__name__)

# Companies registered before this date form the training set. Newer ones form the out-of-time holdout set.
TRAINING_END = dt.date(2023, 1, 1)

LABEL = "fraud_label"

_NON_FEATURE_COLUMNS = (c.COMPANY, LABEL, "is_training")
_TYPE_BUCKETS = 32
_NIGHT_END_HOUR = 6


def build_company_features(
    payments: DataFrame, companies: DataFrame, training_end: dt.date = TRAINING_END
) -> DataFrame:
    """Return one row per company with its label, training flag and features, including companies without payments."""
    label = F.max(c.FRAUD_FLAG)
    profiles = companies.groupBy(c.COMPANY).agg(
        label.alias(LABEL),
        as_flag(
            label.isin(0, 1) & (F.min(c.REGISTERED_AT) < start_of_day(training_end))
        ).alias("is_training"),
        F.min(c.COMPANY_TYPE).alias(c.COMPANY_TYPE),
        *(
            F.max(as_flag(col(flag) == 1)).alias(flag)
            for flag in (c.PHONE_FLAG, c.EMAIL_FLAG)
        ),
    )
    behaviour = _build_behaviour_features(payments)
    return profiles.join(behaviour, c.COMPANY, "left").fillna(
        0.0, behaviour.columns[1:]
    )


def train(features: DataFrame, regularization: float = 0.02) -> PipelineModel:
    """Fit a logistic regression on the training set, or return a constant model if either class is missing."""
    honest_count, fraud_count = count_labels(features, is_training=1)
    if not (honest_count and fraud_count):
        log.warning(
            "The model is constant: there are %d honest and %d fraud accounts to learn from",
            honest_count,
            fraud_count,
        )
        constant_sql = f"SELECT *, {(fraud_count + 1) / (honest_count + fraud_count + 2)}D AS fraud_score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    numeric_columns = [
        name
        for name in features.columns
        if name not in (*_NON_FEATURE_COLUMNS, c.COMPANY_TYPE)
    ]
    stages = [
        FeatureHasher(
            inputCols=[c.COMPANY_TYPE],
            outputCol="type_bucket",
            numFeatures=_TYPE_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*numeric_columns, "type_bucket"], outputCol="features"
        ),
        LogisticRegression(labelCol=LABEL, regParam=regularization, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(features.where(col("is_training") == 1))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each company's predicted fraud probability as ``fraud_score``."""
    scored = model.transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("fraud_score", vector_to_array("probability")[1])
    return scored.select(*_NON_FEATURE_COLUMNS, "fraud_score")


def count_labels(companies: DataFrame, is_training: int) -> tuple[int, int]:
    """Count the honest and fraud accounts in the training or holdout split."""
    split_df = companies.where(col("is_training") == is_training)
    return tuple(
        split_df.agg(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)).first()
    )


def evaluate_holdout(scores: DataFrame) -> dict[str, float | None]:
    """Return the holdout class counts and ROC AUC. The AUC is ``None`` if either class is missing."""
    honest_count, fraud_count = count_labels(scores, is_training=0)
    holdout = scores.where((col("is_training") == 0) & col(LABEL).isin(0, 1))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol=LABEL
    )
    auc = evaluator.evaluate(holdout) if honest_count and fraud_count else None
    return {
        "honest_companies": honest_count,
        "fraud_companies": fraud_count,
        "area_under_roc": auc,
    }


def _build_behaviour_features(payments: DataFrame) -> DataFrame:
    """Build each company's buyer and seller features, pre-aggregating by pair to also count counterparties."""
    log_amount = log1p(F.abs(c.AMOUNT))
    conditions = {
        "self": is_self_payment(),
        "off_hours": is_off_hours(),
        "night": hour(c.CREATED_AT) < _NIGHT_END_HOUR,
        "promo": uses_promotion(),
    }
    pairs = payments.groupBy(*c.PAIR_KEYS).agg(
        count("*").alias("payments"),
        count(c.AMOUNT).alias("amounts"),
        F.sum(log_amount).alias("log_amounts"),
        F.max(log_amount).alias("largest"),
        F.min(c.CREATED_AT).alias("first"),
        F.max(c.CREATED_AT).alias("last"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )

    def build_role_features(role: str) -> list[Column]:
        def mask_by_role(name: str) -> Column:
            return when(col("party_role") == role, col(name))

        payment_count = F.sum(mask_by_role("payments"))
        features = {
            "payments": log1p(payment_count),
            "counterparties": log1p(count(mask_by_role("payments"))),
            "top_pair_share": F.max(mask_by_role("payments")) / payment_count,
            "usual_amount": try_divide(
                F.sum(mask_by_role("log_amounts")), F.sum(mask_by_role("amounts"))
            ),
            "largest_amount": F.max(mask_by_role("largest")),
            "active_days": log1p(
                days_between(F.min(mask_by_role("first")), F.max(mask_by_role("last")))
            ),
            **{
                f"{name}_share": F.sum(mask_by_role(name)) / payment_count
                for name in conditions
            },
        }
        return [feature.alias(f"{role}_{name}") for name, feature in features.items()]

    parties = unpivot_parties(pairs, "*").groupBy(col("party_id").alias(c.COMPANY))
    return parties.agg(*build_role_features("buyer"), *build_role_features("seller"))
