"""Test streaming jobs across micro-batches, restarts and crash recovery."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from paysift.catalog import get_reference_sql
from paysift.operators.frames import create_literal_df
from paysift.plans import monitoring
from paysift.sources.folders import Folder
from paysift.sources.schemas import TRANSACTIONS
from paysift.sources.tables import read_table
from paysift.streaming import monitors, scoring, upsert
from paysift.streaming.inbox import HistoryChangedError, Inbox
from paysift.streaming.keyed_table import KeyedTable
from tests.helpers import (
    make_arrow_table,
    assert_same_table,
    company,
    write_delivery,
    payment,
    payments,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)

DAY = 86_400


@pytest.fixture
def restartable(spark, tmp_path):
    """Return a factory for runners that deliver rows, restart the job and return its result."""

    def make_runner(job, **tables):
        data_dir = write_data_folder(tmp_path / "data", **tables)
        inbox = tmp_path / "inbox"

        def run(rows=None):
            if rows:
                write_delivery(inbox, f"delivery-{len(list(inbox.glob('*')))}", rows)
            return job(spark, data_dir, str(tmp_path / "output"), str(inbox))

        return run

    return make_runner


def crash_once(monkeypatch, target, method_name: str, *, after: bool) -> None:
    """Patch a method to raise on its next call, before or after the original method runs."""
    original = getattr(target, method_name)

    def failing_method(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original)
        if after:
            original(*args, **kwargs)
        raise OSError("simulated crash")

    monkeypatch.setattr(target, method_name, failing_method)


def test_replay_delivers_all_rows_in_multiple_batches(spark, small_dir, tmp_path):
    raw_df = read_table(spark, small_dir, TRANSACTIONS)
    folder = Folder(spark, str(tmp_path))
    inbox = Inbox.following(spark, small_dir, folder)
    query = monitors.clean_transactions(inbox.stream(), folder).start(availableNow=True)
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) >= len(inbox.deliveries()) == 3
    assert sum(batch_sizes) == raw_df.count()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stream_clean_transactions,
        monitoring.stream_flagged_alerts,
        monitoring.stream_off_hours_bursts,
        monitoring.stream_promo_misuse,
        monitoring.stream_baseline_scoring,
        monitoring.upsert_latest_payments,
    ],
)
def test_rerun_ingests_new_source_rows(spark, tmp_path, job):
    rows = [
        payment("F", at=f"2023-10-05 23:{minute:02d}", promotion="P")
        for minute in range(20)
    ]
    for snapshot in (rows[7:], rows):
        data_dir = write_data_folder(
            tmp_path / "data",
            payment_transactions=snapshot,
            companies=[company("F", fraud=1)],
        )
        result = job(spark, data_dir, tmp_path / "output")
    assert_same_table(result, run_sql(get_reference_sql(job), data_dir))


def test_rerun_raises_if_delivered_rows_are_missing_from_source(spark, tmp_path):
    def run(*rows):
        data_dir = write_data_folder(tmp_path / "data", payment_transactions=rows)
        return monitoring.upsert_latest_payments(spark, data_dir, tmp_path / "output")

    run(payment(), payment())
    with pytest.raises(HistoryChangedError):
        run(payment())


@pytest.mark.parametrize(
    "job", [monitoring.stream_clean_transactions, monitoring.upsert_latest_payments]
)
def test_source_table_can_be_ingested_in_place(spark, tmp_path, job):
    table_dir = tmp_path / "data" / f"{TRANSACTIONS}.parquet"
    rows = [payment(promotion="P") for _ in range(8)]
    table_dir.mkdir(parents=True)
    for row_count in (6, 8):
        for i in range(len(list(table_dir.iterdir())), row_count):
            pq.write_table(
                make_arrow_table(TRANSACTIONS, [rows[i]]), table_dir / f"{i}.parquet"
            )
        assert (
            collect_sorted_rows(
                job(spark, tmp_path / "data", tmp_path / "output", in_place=True)
            )
            == rows[:row_count]
        )
    assert not list(tmp_path.rglob("replayed_deliveries"))
    (table_dir / "0.parquet").unlink()
    with pytest.raises(HistoryChangedError):
        job(spark, tmp_path / "data", tmp_path / "output", in_place=True)
    with pytest.raises(ValueError, match="in_place=True"):
        job(spark, tmp_path / "data", tmp_path / "output")


def test_rerun_tolerates_source_compaction_with_any_file_count(spark, tmp_path):
    rows = [payment(promotion="P") for _ in range(40)]
    for row_count, file_count in [(30, 6), (30, 1), (40, 4)]:
        table = Folder(spark, str(tmp_path / "data" / f"{TRANSACTIONS}.parquet"))
        table.write(payments(spark, rows[:row_count]).repartition(file_count))
        assert (
            collect_sorted_rows(
                monitoring.upsert_latest_payments(
                    spark, tmp_path / "data", tmp_path / "output"
                )
            )
            == rows[:row_count]
        )


def test_deduplication_treats_negative_zero_as_zero(restartable):
    run = restartable(monitoring.stream_clean_transactions)
    assert run([payment(amount=0.0, id="p"), payment(amount=-0.0, id="p")]).count() == 1


@pytest.mark.parametrize(
    "job", [monitoring.upsert_latest_payments, monitoring.stream_baseline_scoring]
)
def test_single_row_delivery_touches_one_bucket(
    restartable, monkeypatch, tmp_path, job
):
    run = restartable(job)
    run([payment(f"b{i}", at="2023-10-05", id=str(i)) for i in range(200)])
    buckets_before = set(tmp_path.rglob("bucket=*"))
    reads = []
    original_versions = KeyedTable.versions

    def versions_spy(table, near=None):
        reads.append(original_versions(table, near))
        return reads[-1]

    monkeypatch.setattr(KeyedTable, "versions", versions_spy)
    restated = payment("b7", at="2023-10-06", id="7")
    assert run([restated]).count() == (
        200 if job is monitoring.upsert_latest_payments else 201
    )
    *merge_read_counts, final_read_count = (df.count() for df in reads)
    assert (sum(merge_read_counts), final_read_count) == (1, 201)
    assert len(set(tmp_path.rglob("bucket=*")) - buckets_before) == 1


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    write_delivery(tmp_path / "inbox", "flood", [payment()] * 30_000)
    stream = Inbox(Folder(spark, str(tmp_path / "inbox"))).stream()
    cleaning_job = monitors.clean_transactions(
        stream, Folder(spark, str(tmp_path / "cleaned"))
    )
    query = cleaning_job.start(availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )
    assert cleaning_job.read().count() == 1


def test_deduplicates_across_restarts(restartable):
    run = restartable(monitoring.stream_clean_transactions)
    first = payment(promotion="P")
    late = payment(at=-400 * DAY, promotion="P")
    assert collect_sorted_rows(run([first, first])) == [first]
    assert collect_sorted_rows(run([first, late])) == [first, late]


def test_restated_payment_raises_second_alert_but_duplicate_does_not(
    restartable, either_plan
):
    run = restartable(
        monitoring.stream_flagged_alerts, companies=[company("F", blacklist=1)]
    )
    original = payment("F", "F", id="p")
    assert collect_sorted_rows(run([original, payment()]), "flagged_side") == [
        ("both",)
    ]
    assert run([original, payment("F", "F", id="p", provider="other")]).count() == 2


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the commit", "after the commit"]
)
def test_crash_recovery_counts_rows_exactly_once(restartable, monkeypatch, after):
    run = restartable(monitoring.stream_off_hours_bursts)
    off_hours_rows = [payment(at="2023-03-01 23:10", amount=1) for _ in range(13)]
    crash_once(monkeypatch, KeyedTable, "commit", after=after)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run(off_hours_rows[:12])
    assert collect_sorted_rows(run(off_hours_rows[10:])) == [
        (dt.datetime(2023, 3, 1, 23), 13, 13.0)
    ]


def test_promo_misuse_case_is_opened_updated_and_retracted(restartable):
    run = restartable(monitoring.stream_promo_misuse)

    def deliver_and_get_cases(*days):
        cases_df = run([payment(None, at=day * DAY, promotion="P") for day in days])
        return collect_sorted_rows(cases_df, "count_promotion_usage", "duration")

    assert deliver_and_get_cases(0, 1, 2) == [(3, 2)]
    assert deliver_and_get_cases(-5) == [(4, 7)]
    assert deliver_and_get_cases(26) == []


def test_stateful_micro_batch_writes_one_file_per_bucket(restartable, tmp_path):
    run = restartable(monitoring.stream_promo_misuse)
    assert (
        run([payment(f"b{i % 200}", promotion="P") for i in range(600)]).count() == 200
    )
    assert [
        len(list(bucket.glob("part-*"))) for bucket in tmp_path.rglob("bucket=*")
    ] == [1] * 8


def test_late_arriving_payment_rescores_next_payment(restartable):
    history = [payment(at=f"2023-09-{day}") for day in range(21, 27)]
    run = restartable(monitoring.stream_baseline_scoring, payment_transactions=history)

    def deliver_and_get_scores(*rows):
        return collect_sorted_rows(
            run(rows), "dpt_id", "time_diff", "burst_activity", "unusual_gap"
        )

    on_time = payment(at="2023-10-02", id="due")
    assert deliver_and_get_scores(on_time, history[0]) == [("due", 6 * DAY, 0, 1)]
    assert deliver_and_get_scores(on_time, payment(at="2023-09-30")) == [
        ("due", 2 * DAY, 0, 1)
    ]
    late = payment(at="2023-10-01 23:59", id="late")
    assert deliver_and_get_scores(late) == [
        ("due", 60, 1, 0),
        ("late", 2 * DAY - 60, 0, 1),
    ]


def test_scoring_reads_batch_only_twice(spark, tmp_path, either_plan):
    rows = [
        payment(f"b{i}", at=day)
        for i in range(4)
        for day in ("2023-09-30", "2023-10-02")
    ]
    write_delivery(tmp_path / "inbox", "first", rows)
    folder = Folder(spark, str(tmp_path / "scores"))
    stream = Inbox(Folder(spark, str(tmp_path / "inbox"))).stream()
    baselines = scoring.get_or_create_baselines(
        payments(spark, rows[:4]), monitoring.SCORING_START, folder
    )
    scoring_job = scoring.score_against_baselines(
        stream, baselines, monitoring.SCORING_START, folder
    )
    query = scoring_job.start(availableNow=True)
    query.awaitTermination()
    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == 2 * len(rows)
    assert collect_sorted_rows(scoring_job.read(), "time_diff") == [(2 * DAY,)] * 4


def test_scoring_keeps_missing_buyers_and_restated_payments_and_drops_duplicates(
    restartable,
):
    history = [payment(at="2023-09-20"), payment(None, at="2023-09-20")]
    run = restartable(monitoring.stream_baseline_scoring, payment_transactions=history)
    assert run(history).isEmpty()

    rows = [
        payment(None, at="2023-10-02", id="nobody"),
        payment("", None, None, at="2023-10-02", id="blank"),
    ]
    rows += [
        payment(amount=amount, at="2023-10-01", id="restated") for amount in (1, 2)
    ]
    run(rows * 2)
    late_rows = [
        payment(buyer, at=day)
        for buyer in (None, "")
        for day in ("2023-09-01", "2023-09-29")
    ]
    assert collect_sorted_rows(
        run([*rows, *late_rows, payment(at="2023-09-10")]),
        "dpt_id",
        "transaction_amount",
        "time_diff",
    ) == [
        ("blank", None, 3 * DAY),
        ("nobody", 100, 0),
        ("restated", 1, 11 * DAY),
        ("restated", 2, 0),
    ]


def test_upsert_keeps_latest_record_regardless_of_arrival_order(restartable):
    run = restartable(monitoring.upsert_latest_payments)
    undated, old, new, larger = (
        payment(
            id="p",
            amount=amount,
            updated=day and dt.datetime(2023, 4, day),
            promotion="P",
        )
        for amount, day in [(9, None), (8, 1), (1, 2), (2, 2)]
    )
    assert collect_sorted_rows(run([undated, new])) == [new]
    assert collect_sorted_rows(run([old])) == [new]
    assert collect_sorted_rows(run([larger, new])) == [larger]


def test_interrupted_merge_is_atomic_and_resumable(spark, tmp_path, monkeypatch):
    table = upsert.latest_payments(Folder(spark, str(tmp_path / "table")))
    inbox = Inbox(Folder(spark, str(tmp_path / "inbox")))
    first = payment(promotion="P")
    second = payment(promotion="P")
    write_delivery(tmp_path / "inbox", "day.1", [first])
    assert upsert.merge_pending(table, inbox) == ["day.1"]

    write_delivery(tmp_path / "inbox", "day.2", [first, second])
    crash_once(monkeypatch, Folder, "write_text", after=False)
    with pytest.raises(OSError, match="simulated crash"):
        upsert.merge_pending(table, inbox)
    assert collect_sorted_rows(table.read()) == [first]

    assert upsert.merge_pending(table, inbox) == ["day.2"]
    assert collect_sorted_rows(table.read()) == [first, second]
    assert upsert.select_rows_to_upsert(inbox.read("day.2"), table).isEmpty()


def test_compaction_keeps_current_state_and_drops_old_versions(spark, tmp_path):
    def make_df(*rows):
        return create_literal_df(spark, rows, "key string, value int")

    table = KeyedTable(
        Folder(spark, str(tmp_path)),
        make_df().schema,
        ["key"],
        fan_in=2,
        keeps_all_labels=True,
    )
    table.commit("first", make_df(("a", 1), ("b", 1), (None, 1)))
    table.commit(
        "second", make_df(("a", 2), ("b", -1), (None, 2)), delete_where=col("value") < 0
    )
    assert table.versions().count() == 3
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 2)]
    table.commit("third", make_df((None, 3), ("b", 3)))
    table.commit("fourth", make_df(("b", 4)))
    assert table.versions().where("key = 'b'").count() == 1
    assert collect_sorted_rows(table.read()) == [(None, 3), ("a", 2), ("b", 4)]
    assert table.labels() == ["first", "second", "third", "fourth"]
