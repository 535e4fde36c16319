"""Streaming jobs that process all available input and return their persisted results.

With ``inbox_dir``, a job reads the batches delivered to that folder. Otherwise, it streams the data folder's
payments in several batches, from a copy or ``in_place`` (see ``Inbox.following``). Rerunning with the same
``output_dir`` resumes the job and processes only new data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paysift.dataset import load_companies, load_payments
from paysift.sources.folders import Folder
from paysift.sources.workspace import resolve_output_folder
from paysift.streaming import monitors, scoring, upsert
from paysift.streaming.inbox import Inbox

# Baselines are fitted on payments before this date; payments on or after it are scored.
SCORING_START = dt.date(2023, 10, 1)


def stream_clean_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Clean incoming payments and write them to a deduplicated table."""
    folder, inbox = _prepare_stream(
        spark, data_dir, output_dir, inbox_dir, in_place, "clean_transactions"
    )
    return monitors.clean_transactions(inbox.stream(), folder).catch_up()


def stream_flagged_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Emit an alert for every incoming payment involving a fraud-flagged or blacklisted company."""
    folder, inbox = _prepare_stream(
        spark, data_dir, output_dir, inbox_dir, in_place, "flagged_alerts"
    )
    return monitors.flagged_alerts(
        inbox.stream(), load_companies(spark, data_dir), folder
    ).catch_up()


def stream_off_hours_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Maintain a table of hourly windows outside business hours with at least twelve payments."""
    folder, inbox = _prepare_stream(
        spark, data_dir, output_dir, inbox_dir, in_place, "off_hours_bursts"
    )
    return monitors.off_hours_bursts(inbox.stream(), folder).catch_up()


def stream_promo_misuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Maintain a table of buyers that reuse a promotion with the same seller within 30 days."""
    folder, inbox = _prepare_stream(
        spark, data_dir, output_dir, inbox_dir, in_place, "promo_misuse"
    )
    return monitors.promo_misuse(inbox.stream(), folder).catch_up()


def stream_baseline_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    start: dt.date = SCORING_START,
    in_place: bool = False,
) -> DataFrame:
    """Score payments on or after ``start`` against baselines fitted on the data folder's earlier payments."""
    folder, inbox = _prepare_stream(
        spark,
        data_dir,
        output_dir,
        inbox_dir,
        in_place,
        f"baseline_scores_from_{start}",
    )
    baselines = scoring.get_or_create_baselines(
        load_payments(spark, data_dir), start, folder
    )
    return scoring.score_against_baselines(
        inbox.stream(), baselines, start, folder
    ).catch_up()


def upsert_latest_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Upsert each new batch into the table holding the latest record for each payment."""
    folder, inbox = _prepare_stream(
        spark, data_dir, output_dir, inbox_dir, in_place, "latest_payments"
    )
    table = upsert.latest_payments(folder)
    upsert.merge_pending(table, inbox)
    return table.read()


def _prepare_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    inbox_dir: str | None,
    in_place: bool,
    name: str,
) -> tuple[Folder, Inbox]:
    folder = resolve_output_folder(spark, output_dir, "live") / name
    if inbox_dir:
        return folder, Inbox(Folder(spark, str(inbox_dir)))
    return folder, Inbox.following(spark, data_dir, folder, in_place)
