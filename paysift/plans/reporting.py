"""Jobs for analyst views, monthly reports and backfills, the feature store, the misuse report and the dashboard."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paysift.columns import CREATED_AT
from paysift.dataset import apply_per_buyer, load_companies, load_payments
from paysift.functions.clock import is_in_months, start_of_day, parse_month
from paysift.operators import dashboard, promotions, reports, rules
from paysift.operators.behaviour import (
    prefilter_active_buyers,
    transaction_frequency_metrics,
)
from paysift.operators.profiling import count_rows
from paysift.sources.feature_tables import read_features
from paysift.sources.folders import Folder
from paysift.sources.schemas import TRANSACTIONS
from paysift.sources.tables import read_table
from paysift.sources.workspace import resolve_output_folder, staged
from paysift.streaming.feature_store import FeatureStore

log = logging.getLogger(__name__)

DEFAULT_MONTH = "2023-03"
DEFAULT_CUTOFF = dt.date(2023, 12, 1)

_FEATURE_STORE_NAME = "timing_features"
_HISTORY_SCHEMA = (
    f"{reports.MONTH} string, fraud_transaction_amounts long, fraud_users long, fraud_transactions long, "
    "suspicious_buyer_seller_pairs long"
)


def register_views(
    payments: DataFrame, companies: DataFrame, metrics: DataFrame
) -> list[str]:
    """Register temp views for the cleaned tables, timing features and two fraud rules, and return their names."""
    views = {
        "cleaned_transactions": payments,
        "cleaned_companies": companies,
        "transaction_frequency_metrics": metrics,
        "suspicious_buyer_seller_pairs": rules.suspicious_pairs(metrics),
        "flagged_users_transactions": rules.flagged_user_transactions(
            payments, companies
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def publish_fraud_views(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Register the five temp views in the session and return the row count of each."""
    metrics = _load_or_build_timing_features(spark, data_dir, features_dir)
    view_names = register_views(
        load_payments(spark, data_dir), load_companies(spark, data_dir), metrics
    )
    return count_rows(
        {name: spark.sql(f"SELECT * FROM {name}") for name in view_names}, "view_name"
    )


def monthly_fraud_report(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    features_dir: str | None = None,
) -> DataFrame:
    """Report the fraud amount, fraud accounts, fraud pairs and other suspicious pairs for a ``YYYY-MM`` month."""
    metrics = _load_or_build_timing_features(spark, data_dir, features_dir, month)
    return reports.monthly_fraud_reports(
        metrics, load_companies(spark, data_dir), [month]
    )


def refresh_stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store timing features up to ``cutoff``, apply the later payments, and return the diff of suspicious pairs.

    Existing features in the output folder are retained, so a rerun reports no changes.
    """
    store = FeatureStore(
        resolve_output_folder(spark, output_dir, "features") / _FEATURE_STORE_NAME
    )
    payments = read_table(spark, data_dir, TRANSACTIONS)
    is_before_cutoff = col(CREATED_AT) < start_of_day(cutoff)
    store.apply(payments.where(is_before_cutoff))
    return _apply_delivery(store, payments.where(~is_before_cutoff))


def deliver_to_features(
    spark: SparkSession, data_dir: str, features_dir: str
) -> DataFrame:
    """Apply the payments in ``data_dir`` to the feature store and return the diff of their buyers' suspicious pairs."""
    store = FeatureStore(Folder(spark, str(features_dir)) / _FEATURE_STORE_NAME)
    batch = read_table(spark, data_dir, TRANSACTIONS)
    return _apply_delivery(store, batch, buyers_of=batch)


def monthly_fraud_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Backfill missing months in the report history, recompute those in ``redo``, and return the history.

    Each month is a single-file partition written atomically, so no separate progress tracking is needed.
    All pending months are computed in one pass because each needs the buyers' full histories. Months without
    payments have no report, and recomputing a month that no longer has any payments removes its report.
    """
    history = (
        resolve_output_folder(spark, output_dir, "history")
        / "monthly_fraud_report.parquet"
    )

    def read_history() -> DataFrame:
        paths = [history.path] if history.exists() else []
        history_df = spark.read.schema(_HISTORY_SCHEMA).parquet(*paths)
        return history_df.select(
            reports.MONTH,
            *(name for name in history_df.columns if name != reports.MONTH),
        )

    payments = load_payments(spark, data_dir)
    existing_months = {report[reports.MONTH] for report in read_history().collect()}
    active_months = set(reports.active_months(payments))
    redo_months = {f"{parse_month(month):%Y-%m}" for month in redo}
    for month in (redo_months & existing_months) - active_months:
        (history / f"{reports.MONTH}={month}").write(
            spark.read.schema(_HISTORY_SCHEMA).parquet().drop(reports.MONTH)
        )
    pending_months = sorted(active_months - (existing_months - redo_months))
    log.info(
        "%d months are stored; reporting %s",
        len(existing_months),
        ", ".join(pending_months) or "none",
    )
    if pending_months:
        metrics = apply_per_buyer(spark, data_dir, transaction_frequency_metrics)
        reports_df = reports.monthly_fraud_reports(
            metrics, load_companies(spark, data_dir), pending_months
        )
        writer = reports_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(reports.MONTH).parquet(history.path)
    return read_history()


def promo_misuse_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the report of buyers who used the same promotion at least three times."""
    destination = (
        resolve_output_folder(spark, output_dir, "misuse")
        / "promo_misuse_report.parquet"
    )
    return destination.write(
        promotions.promo_misuse_report(load_payments(spark, data_dir))
    )


def fraud_trend_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "day",
) -> DataFrame:
    """Write and return the dashboard cube of payments by period, method and fraud flag, with all subtotals."""
    cube = reports.fraud_trend_cube(
        load_payments(spark, data_dir), load_companies(spark, data_dir), period
    )
    return (
        resolve_output_folder(spark, output_dir, "dashboard")
        / "fraud_trend_cube.parquet"
    ).write(cube)


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trend, network and misuse tables by day, week and month, and return a summary of every cell."""
    panels = {
        "trend": dashboard.trend_panel,
        "network": dashboard.network_panel,
        "misuse": dashboard.misuse_panel,
    }
    output = resolve_output_folder(spark, output_dir, "dashboard")
    with staged(
        dashboard.daily_flows(
            load_payments(spark, data_dir), load_companies(spark, data_dir)
        )
    ) as flows:
        tables = output.write_tables(
            {
                f"dashboard_{name}": partial(panel, flows)
                for name, panel in panels.items()
            }
        )
    return dashboard.cell_summary(*tables.values())


def _load_or_build_timing_features(
    spark: SparkSession,
    data_dir: str,
    features_dir: str | None,
    month: str | None = None,
) -> DataFrame:
    """Load timing features from ``features_dir``, as written by ``refresh_stored_features`` or ``build_feature_tables``.

    If ``features_dir`` is None, compute them instead. If ``month`` is given, other months may be omitted.
    """

    def compute_metrics(payments: DataFrame) -> DataFrame:
        if month:
            payments = prefilter_active_buyers(
                payments, is_in_months(col(CREATED_AT), [parse_month(month)])
            )
        return transaction_frequency_metrics(payments)

    if features_dir is None:
        return apply_per_buyer(spark, data_dir, compute_metrics)
    folder = Folder(spark, str(features_dir))
    if (folder / _FEATURE_STORE_NAME).exists():
        return FeatureStore(folder / _FEATURE_STORE_NAME).metrics()
    return read_features(folder, "transaction_frequency_metrics", month)


def _apply_delivery(
    store: FeatureStore, batch: DataFrame, buyers_of: DataFrame | None = None
) -> DataFrame:
    """Apply a batch, refresh the ``suspicious_pairs`` temp view, and return the diff against the previous state."""
    pairs_before = rules.suspicious_pairs(store.metrics(buyers_of))
    store.apply(batch)
    rules.suspicious_pairs(store.metrics()).createOrReplaceTempView("suspicious_pairs")
    return rules.diff_suspicious_pairs(
        pairs_before, rules.suspicious_pairs(store.metrics(buyers_of))
    )
