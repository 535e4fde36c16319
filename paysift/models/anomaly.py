"""Payment anomaly detection based on Mahalanobis distance.

The model stores the feature means and covariance of payments with a positive amount, and scores payments by their
Mahalanobis distance. A zero, negative or missing amount adds a penalty based on how rare that kind is. Fitting
takes two aggregations, scoring is a single expression, and every score decomposes into per-feature contributions.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    covar_pop,
    element_at,
    lit,
    log1p,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from paysift.columns import AMOUNT, PAIR_KEYS, PAYMENT_DETAIL_COLUMNS
from paysift.operators.behaviour import BURST_FLAGS
from paysift.operators.scaling import (
    SCALED_TIME,
    relationship_score,
    transaction_scaled,
)
from paysift.skew.joins import Lookup, join_lookups

FEATURES = ("amount_size", SCALED_TIME, "relationship_score", *BURST_FLAGS)
IRREGULAR_AMOUNT_KINDS = ("zero", "negative", "missing")

# Added to the diagonal to keep the covariance matrix invertible when a feature is constant in training.
_RIDGE = 1e-6


def build_payment_features(metrics: DataFrame) -> DataFrame:
    """Return each payment in the frequency metrics with its ``amount_kind`` and the ``FEATURES``.

    ``amount_size`` is the signed log of the amount, so a large negative amount lies far from all positive ones.
    It is null for a zero or missing amount. The relationship score is null if the buyer or seller id is missing.
    """
    pair_scores = Lookup.of(relationship_score(metrics), *PAIR_KEYS)
    amount = col(AMOUNT)
    kind = (
        when(amount > 0, "positive")
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
        .otherwise("missing")
    )
    signed_log = when(amount != 0, signum(amount) * log1p(F.abs(amount)))
    features = transaction_scaled(join_lookups(metrics, pair_scores)).withColumns(
        {"amount_kind": kind, "amount_size": signed_log}
    )
    return features.select(*PAYMENT_DETAIL_COLUMNS, "amount_kind", *FEATURES)


@dataclass(frozen=True)
class BaselineModel:
    """The means and inverse covariance matrix of the ``FEATURES``, with a rarity penalty per irregular amount kind."""

    means: list[float]
    precision: list[list[float]]
    rarities: dict[str, float]

    @classmethod
    def fit(cls, features: DataFrame) -> BaselineModel:
        """Fit on payments with a positive amount and no missing features, and estimate the other kinds' rarity."""
        means = array(*(avg(name) for name in FEATURES))
        covariance = array(
            *(
                covar_pop(*sorted((row, column)))
                for row in FEATURES
                for column in FEATURES
            )
        )
        training_df = features.where(col("amount_kind") == "positive").dropna(
            subset=list(FEATURES)
        )
        stats = training_df.agg(means, covariance).first()
        mean_vector, flat_covariance = (
            np.nan_to_num(np.array(values, dtype=float)) for values in stats
        )
        num_features = len(FEATURES)
        precision = np.linalg.inv(
            flat_covariance.reshape(num_features, num_features)
            + _RIDGE * np.eye(num_features)
        )

        # Twice the negative log-probability is on the same scale as a squared Mahalanobis distance.
        counts = dict(features.groupBy("amount_kind").count().collect())
        rarities = {
            kind: 2 * math.log((sum(counts.values()) + 1) / (counts.get(kind, 0) + 1))
            for kind in IRREGULAR_AMOUNT_KINDS
        }
        return cls(mean_vector.tolist(), precision.tolist(), rarities)

    @classmethod
    def from_json(cls, text: str) -> BaselineModel:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and its largest contributor, ``main_factor``. Null features are mean-imputed."""
        centred = [
            zeroifnull(col(name) - mean)
            for name, mean in zip(FEATURES, self.means, strict=True)
        ]

        def compute_contribution(index: int) -> Column:
            terms = zip(self.precision[index], centred, strict=True)
            return centred[index] * sum(
                weight * deviation for weight, deviation in terms
            )

        rarity = sum(
            when(col("amount_kind") == kind, penalty).otherwise(0)
            for kind, penalty in self.rarities.items()
        )
        contributions = col("_parts")
        factors = [*FEATURES, "amount_kind"]
        squared_score = sum(contributions[index] for index in range(len(factors)))
        max_position = array_position(contributions, array_max(contributions)).cast(
            "int"
        )
        return features.withColumn(
            "_parts", array(*map(compute_contribution, range(len(FEATURES))), rarity)
        ).select(
            *features.columns,
            sqrt(F.abs(squared_score)).alias("anomaly_score"),
            element_at(lit(factors), max_position).alias("main_factor"),
        )
