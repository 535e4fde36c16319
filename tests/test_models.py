import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from paysift.dataset import load_companies, load_payments
from paysift.models import anomaly, classifier
from paysift.operators.behaviour import transaction_frequency_metrics
from paysift.plans import learning
from tests.helpers import (
    assert_same_table,
    company,
    payment,
    payments,
    collect_sorted_rows,
    write_data_folder,
)


def compute_pairwise_auc(positive_scores, negative_scores) -> float:
    differences = np.subtract.outer(
        np.asarray(positive_scores), np.asarray(negative_scores)
    )
    return np.mean(differences > 0) + np.mean(differences == 0) / 2


@pytest.fixture(scope="module")
def trained(spark, supplied_data, tmp_path_factory):
    data_dir = str(supplied_data / "sf0.1")
    output_dir = tmp_path_factory.mktemp("classifier")
    return (
        data_dir,
        output_dir,
        learning.fraud_company_classifier(spark, data_dir, str(output_dir)),
    )


def test_holdout_auc_meets_threshold_and_matches_report(trained):
    _, output_dir, scores = trained
    holdout = scores.where("is_training = 0").toPandas()
    auc = compute_pairwise_auc(
        *(holdout.fraud_score[holdout.fraud_label == label] for label in (1, 0))
    )
    assert auc >= 0.7
    reported_metrics = json.loads(
        (output_dir / "fraud_company_quality.json").read_text()
    )
    assert reported_metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_saved_model_reproduces_scores_without_retraining(spark, trained):
    data_dir, output_dir, scores = trained
    assert_same_table(
        learning.score_companies(
            spark, data_dir, str(output_dir / "fraud_company_model")
        ),
        scores,
    )


def test_holdout_labels_and_account_statuses_do_not_leak_into_scores(spark, medium_dir):
    def train_and_score(companies_df):
        features = classifier.build_company_features(
            load_payments(spark, medium_dir), companies_df
        ).checkpoint()
        return dict(
            collect_sorted_rows(
                classifier.score(classifier.train(features), features),
                "company_id",
                "fraud_score",
            )
        )

    original_df = load_companies(spark, medium_dir)
    is_holdout = expr(
        "min(year(company_registered_datetime)) OVER (PARTITION BY company_id) >= 2023"
    )
    modified_df = original_df.withColumns(
        {
            "user_fraud_flag": when(is_holdout, 1).otherwise(col("user_fraud_flag")),
            "blacklist_account_flag": lit(1),
            "company_kyc_status_name": lit("other"),
            "company_kyb_status_name": lit("other"),
        }
    )
    assert train_and_score(modified_df) == pytest.approx(
        train_and_score(original_df), abs=1e-9
    )


def test_each_company_gets_one_score_on_edge_case_data(spark, awkward_dir):
    scores = collect_sorted_rows(learning.fraud_company_classifier(spark, awkward_dir))
    assert [row[:1] for row in scores] == collect_sorted_rows(
        load_companies(spark, awkward_dir).select("company_id").distinct()
    )
    assert all(0 <= row[-1] <= 1 for row in scores)


def test_single_class_training_set_yields_constant_score(spark, tmp_path):
    rows = [
        company("old"),
        company("new", fraud=1, year=2023),
        company("unlabelled", fraud=None),
    ]
    data_dir = write_data_folder(tmp_path / "data", companies=rows)
    output_dir = tmp_path / "output"
    scores = learning.fraud_company_classifier(spark, data_dir, output_dir)
    assert collect_sorted_rows(scores) == [
        ("new", 1, 0, 1 / 3),
        ("old", 0, 1, 1 / 3),
        ("unlabelled", None, 0, 1 / 3),
    ]
    assert_same_table(
        learning.score_companies(spark, data_dir, output_dir / "fraud_company_model"),
        scores,
    )
    assert (
        json.loads((output_dir / "fraud_company_quality.json").read_text())[
            "fraud_companies"
        ]
        == 1
    )


def test_anomaly_scores_are_mahalanobis_distances(spark, awkward_dir, tmp_path):
    scored = learning.payment_anomaly_scores(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    assert len(scored) == load_payments(spark, awkward_dir).count()
    features = scored[list(anomaly.FEATURES)]
    baseline = features[scored.transaction_amount > 0].dropna()
    deviations = (features - baseline.mean()).fillna(0).to_numpy()
    contributions = deviations * np.linalg.solve(baseline.cov(ddof=0), deviations.T).T
    kind_frequencies = (
        scored.amount_kind.map(scored.amount_kind.value_counts()) + 1
    ) / (len(scored) + 1)
    rarity_penalty = np.where(
        scored.transaction_amount > 0, 0, -2 * np.log(kind_frequencies)
    )
    assert scored.anomaly_score.to_numpy() == pytest.approx(
        np.sqrt(contributions.sum(axis=1) + rarity_penalty), rel=1e-3
    )

    saved_model = anomaly.BaselineModel.from_json(
        (tmp_path / "normal_behaviour.json").read_text()
    )
    assert saved_model.means == pytest.approx(list(baseline.mean()))


def test_injected_anomalies_score_highest_for_holdout_buyers(spark):
    rng = random.Random(5)
    rows = [
        payment(
            f"b{buyer:02d}",
            f"s{rng.randrange(3)}",
            rng.uniform(90, 110),
            day * 86_400 + rng.randrange(9000),
        )
        for buyer in range(40)
        for day in range(20)
    ]
    rows += [
        payment(f"b{buyer}", "fence", 9e6, 9 * 86_400 + 9001, id=f"planted{buyer}")
        for buyer in (31, 35)
    ]
    rows += [
        payment("b33", "s0", -5e6, 20 * 86_400, id="refund"),
        payment("b34", "s0", 8e10, 20 * 86_400, id="huge"),
    ]
    rows += [
        payment(f"b{buyer:02d}", "s0", 0, 20 * 86_400) for buyer in range(0, 40, 4)
    ]
    features = anomaly.build_payment_features(
        transaction_frequency_metrics(payments(spark, rows))
    ).checkpoint()
    model = anomaly.BaselineModel.fit(features.where("buyer_id < 'b30'"))
    top_anomalies = (
        model.score(features.where("buyer_id >= 'b30'"))
        .orderBy(desc("anomaly_score"))
        .take(4)
    )
    assert {row.dpt_id for row in top_anomalies} == {
        "planted31",
        "planted35",
        "refund",
        "huge",
    }


@pytest.mark.parametrize(
    "job", [learning.fraud_company_classifier, learning.payment_anomaly_scores]
)
def test_empty_input_returns_no_scores(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
