"""Test storage layout optimisations: page skipping by key, partition pruning by month and bucketing by buyer."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, format_string, length, struct, when, xxhash64

from paysift.catalog import get_reference_sql
from paysift.operators.behaviour import transaction_frequency_metrics
from paysift.operators.frames import union_all
from paysift.plans import analysis, ingestion, reporting
from paysift.queries import features, fraud
from paysift.session import GROUP_ROWS_SETTING, PUSHED_KEYS_SETTING, session_settings
from paysift.sources import skipping
from paysift.sources.folders import Folder
from paysift.streaming.feature_store import FeatureStore
from paysift.streaming.keyed_table import KeyedTable
from tests.helpers import (
    assert_same_table,
    sum_operator_metric,
    payment,
    payments,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_data_folder,
)


def generate_payments(spark, start_id: int, num_rows: int, num_buyers: int):
    columns = {
        "dpt_id": format_string("p%d", "id"),
        "buyer_id": when(
            col("id") % 50 > 0, format_string("b%d", col("id") % num_buyers)
        ),
        "transaction_amount": (col("id") % 97).cast("double"),
    }
    template = (
        payments(spark, [payment()]).select(struct("*")).scalar().alias("template")
    )
    base_df = (
        spark.range(start_id, start_id + num_rows)
        .select("id", template)
        .select("id", "template.*")
    )
    return base_df.withColumns(columns).drop("id")


def test_incremental_batch_cost_is_independent_of_history_size(
    spark, tmp_path, monkeypatch
):
    original_read, costs = KeyedTable.read, {}
    for num_rows in (100_000, 1_000_000):
        store, reads = FeatureStore(Folder(spark, str(tmp_path / str(num_rows)))), []
        history = generate_payments(spark, 0, num_rows, num_rows // 5)
        batch = generate_payments(spark, 10**7, 500, num_rows // 5)
        store.apply(history)
        with monkeypatch.context() as mp:
            mp.setattr(
                KeyedTable,
                "read",
                lambda *args, near: reads.append(original_read(*args, near))
                or reads[-1],
            )
            store.apply(batch)
        costs[num_rows] = sum_operator_metric(
            *reads, "Scan parquet", "numOutputRows"
        ), sum_operator_metric(*reads, "Exchange", "recordsRead")

    # The batch's 490 buyers have five earlier payments each. The ten payments with a null buyer need no history.
    assert costs[100_000][1] == costs[1_000_000][1] == 490 * 5
    assert costs[1_000_000][0] < 0.07 * 1_000_000
    in_sample = length("buyer_id") <= 4
    expected = transaction_frequency_metrics(history.union(batch).where(in_sample))
    assert_same_table(store.metrics().where(in_sample), expected)


def test_large_batch_shuffles_each_payment_once_and_read_shuffles_only_changed_rows(
    spark, tmp_path
):
    store = FeatureStore(Folder(spark, str(tmp_path)))
    rows = [payment(f"b{n % 100}", at=n) for n in range(3100)]
    writer_patch = patch.object(skipping, "sorted_writer", wraps=skipping.sorted_writer)
    with session_settings(
        spark, {PUSHED_KEYS_SETTING: "10"}
    ), writer_patch as spy_writer:
        for batch in (rows[:3000], rows[3000:]):
            store.apply(payments(spark, batch))
    shuffled_row_counts = [
        sum_operator_metric(call.args[0], "Exchange", "shuffleRecordsWritten")
        for call in spy_writer.call_args_list
    ]
    assert shuffled_row_counts == [3000, 3100]
    assert (
        sum_operator_metric(store.metrics(), "Exchange", "shuffleRecordsWritten") == 100
    )
    assert_same_table(
        store.metrics(), transaction_frequency_metrics(payments(spark, rows))
    )


def test_overlapping_batches_with_hot_buyer_match_full_recompute(spark, tmp_path):
    store = FeatureStore(Folder(spark, str(tmp_path)))
    rows = [
        payment(("hot", None, f"b{n % 31}")[n % 3], amount=n % 17 * n, at=n * n)
        for n in range(600)
    ]
    settings = {
        GROUP_ROWS_SETTING: "100",
        PUSHED_KEYS_SETTING: "10",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        for batch in (rows[30:] * 2, rows[:60]):
            store.apply(payments(spark, batch))
        stored_metrics = store.metrics().toArrow()
    assert_same_table(
        transaction_frequency_metrics(payments(spark, rows)), stored_metrics
    )


@pytest.mark.parametrize("stores_hash", [True, False])
def test_data_skipping_returns_all_matching_rows(spark, tmp_path, stores_hash):
    df = spark.range(20_000).selectExpr("id", "nullif(id % 900, 0) AS key", "0 AS part")
    key_hash = xxhash64("key")
    (skipping.sorted_writer(df, key_hash, "part") if stores_hash else df.write).parquet(
        str(tmp_path / "table")
    )
    stored_df = spark.read.schema(
        f"id long, key long, {skipping.KEY_HASH} long"
    ).parquet(str(tmp_path / "table"))
    hashes = [value for (value,) in df.where("id < 450").select(key_hash).collect()]
    matched_df = union_all(
        skipping.filter_by_hashes(stored_df, key_hash, chunk)
        for chunk in skipping.chunk_hashes(hashes)
    )
    assert collect_sorted_rows(matched_df, "id") == collect_sorted_rows(
        df.where("id % 900 < 450"), "id"
    )


@pytest.mark.parametrize("as_csv", [False, True])
def test_monthly_report_prunes_feature_table_partitions(
    spark, small_dir, tmp_path, as_csv
):
    analysis.build_feature_tables(spark, small_dir, tmp_path, as_csv)
    report = reporting.monthly_fraud_report(spark, small_dir, features_dir=tmp_path)
    assert_same_table(
        report, run_sql(get_reference_sql(reporting.monthly_fraud_report), small_dir)
    )
    if not as_csv:
        table_dir = tmp_path / "transaction_frequency_metrics.parquet"
        assert re.search(
            r"PartitionFilters: .*created_month#\d+ = 2023-03",
            get_physical_plan(report),
        )
        assert sum_operator_metric(report, "Scan parquet", "numFiles") == len(
            list(table_dir.glob("created_month=2023-03/part-*"))
        )
        assert len(list(table_dir.glob("created_month=*"))) == 12


def test_bucketed_payments_avoid_shuffle_in_new_session(
    spark, small_dir, awkward_dir, tmp_path
):
    cleaned_dir = tmp_path / "it's 100% clean"
    for data_dir in (awkward_dir, small_dir):
        ingestion.clean_payment_tables(spark, data_dir, cleaned_dir, as_parquet=True)
    for query in (
        features.transaction_frequency_metrics,
        fraud.suspicious_pairs,
        fraud.pair_relationship_stats,
    ):
        result = query(spark.newSession(), cleaned_dir)
        assert "Exchange" not in get_physical_plan(result)
        assert_same_table(result, run_sql(get_reference_sql(query), small_dir))
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_hot_buyer_is_excluded_from_bucketing(spark, tmp_path):
    rows = [
        payment(f"b{n % 400}" if n % 3 else "hot", amount=n % 89, at=n * n)
        for n in range(3000)
    ]
    data_dir = write_data_folder(tmp_path / "raw", payment_transactions=rows)
    with session_settings(spark, {GROUP_ROWS_SETTING: "100"}):
        ingestion.clean_payment_tables(
            spark, data_dir, tmp_path / "clean", as_parquet=True
        )
    table_dir = tmp_path / "clean" / "payment_transactions.parquet"
    assert collect_sorted_rows(
        spark.read.parquet(str(table_dir / "key_kind=hot")).groupBy("buyer_id").count()
    ) == [("hot", 1000)]
    assert (
        len(list(table_dir.glob("key_kind=hot/part-*")))
        == len(list(table_dir.glob("key_kind=ordinary/part-*")))
        > 1
    )

    metrics = features.transaction_frequency_metrics(spark, tmp_path / "clean")
    assert sum_operator_metric(metrics, "Exchange", "shuffleRecordsWritten") == 1000
    assert_same_table(
        metrics,
        run_sql(get_reference_sql(features.transaction_frequency_metrics), data_dir),
    )
