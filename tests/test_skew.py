import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from paysift.operators.cleaning import drop_duplicate_rows
from paysift.session import (
    GROUP_ROWS_SETTING,
    HOT_TABLE_SETTING,
    broadcast_threshold,
    session_settings,
)
from paysift.skew.distribution import Distribution
from paysift.skew.groups import (
    RangePartitionedGroups,
    SinglePartitionGroups,
    apply_per_group,
)
from paysift.skew.hot_keys import find_hot_keys
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.folders import Folder
from paysift.sources.workspace import checkpoint_measuring
from tests.helpers import (
    assert_same_table,
    sum_operator_metric,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark):
    """Yield skewed data: a third of the rows have key 0, about a tenth have a null key, the rest form small groups."""
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, 0)
        .when(row_id % 7 == 0, None)
        .otherwise(1 + row_id % 5000)
    )
    settings = {
        GROUP_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(NUM_ROWS).select("id", key.alias("key"))


@pytest.fixture(scope="module")
def grouped(spark):
    rng = random.Random(3)
    keys = [
        *rng.choices(["a", "b", None], weights=[5, 1, 2], k=900),
        "single",
        "blank",
        "blank",
    ]
    values = [
        None if key == "blank" else rng.choice([None, 7.0, 7.0, rng.uniform(-9, 99)])
        for key in keys
    ]
    times = [rng.choice([50, rng.randrange(100)]) for _ in keys]
    return spark.createDataFrame(
        pa.table({"id": range(len(keys)), "key": keys, "time": times, "value": values})
    )


def largest_task_share(df) -> float:
    partition_sizes = df.checkpoint().groupBy(spark_partition_id()).count()
    return max(size for _, size in partition_sizes.collect()) / NUM_ROWS


def test_only_oversized_groups_are_detected_as_hot_keys(lopsided):
    hot_keys, hot_ids = find_hot_keys(lopsided, ["key"], ["id"])
    assert collect_sorted_rows(
        hot_keys.split(lopsided)[1].select("key").distinct()
    ) == [(None,), (0,)]
    assert hot_ids is None


@pytest.mark.parametrize(
    "table_limit", ["1000000", "0"], ids=["broadcast", "too many to broadcast"]
)
def test_all_hot_keys_are_split_with_or_without_broadcast(spark, table_limit):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id < 80000, id % 40, id) AS key", "double(id % 997) AS value"
    )

    def summarise(df, groups):
        return groups.summary(df, {}, ["value"]).withColumn(
            "is_split", lit(isinstance(groups, RangePartitionedGroups))
        )

    settings = {
        GROUP_ROWS_SETTING: "100",
        HOT_TABLE_SETTING: table_limit,
        "spark.sql.shuffle.partitions": "4",
    }
    with session_settings(spark, settings):
        summary = apply_per_group(skewed_df, ["key"], summarise)
        assert ("Broadcast" in get_physical_plan(summary)) == (table_limit != "0")
        assert_same_table(
            summary,
            summarise(skewed_df, SinglePartitionGroups(["key"])).withColumn(
                "is_split", col("key") < 40
            ),
        )


def test_hot_key_row_numbering_is_distributed_across_tasks(lopsided):
    numbered_df = apply_per_group(
        lopsided, ["key"], lambda df, groups: groups.with_position(df, ["id"], "place")
    )
    assert largest_task_share(numbered_df) < 0.12
    assert (
        numbered_df.where(
            (col("key") == 0) & (col("place") == col("id") / 3 + 1)
        ).count()
        == NUM_ROWS / 3
    )


@pytest.mark.parametrize(
    "table_limit", ["1000000", "0"], ids=["broadcast", "too many to broadcast"]
)
def test_hot_key_join_is_distributed_across_tasks(spark, lopsided, table_limit):
    lookup_df = spark.range(0, 5000, 2).selectExpr(
        "id AS key", "concat('n', id) AS name"
    )
    with session_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_TABLE_SETTING: table_limit},
    ):
        joined_df = join_lookups(lopsided, Lookup.of(lookup_df, "key"))
        broadcast_columns = re.findall(
            r"BroadcastExchange\nInput.*", get_physical_plan(joined_df)
        )
        assert bool(broadcast_columns) == (
            table_limit != "0"
        ) and "name#" not in "".join(broadcast_columns)
        assert largest_task_share(joined_df) < 0.25
    assert_same_table(
        joined_df, lopsided.join(lookup_df, "key", "left").select("id", "key", "name")
    )


def test_hot_key_in_highly_compressed_file_is_detected_and_joined_across_tasks(
    spark, tmp_path
):
    df = spark.range(4_000_000, numPartitions=1).selectExpr(
        "if(id < 3000000, 0, id div 1000) AS key", "'x' AS value"
    )
    df = Folder(spark, str(tmp_path)).write(df)
    [hot_keys] = find_hot_keys(df, ["key"])
    assert collect_sorted_rows(hot_keys.split(df)[1].groupBy("key").count()) == [
        (0, 3_000_000)
    ]

    lookup = Lookup.of(spark.range(4000).selectExpr("id AS key", "-id AS name"), "key")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        counts_df = (
            join_lookups(df, lookup)
            .groupBy(spark_partition_id())
            .agg(count_if(col("name") == -col("key")))
        )
        partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 1_500_000


def test_hot_key_detection_samples_before_deduplication_shuffle(lopsided):
    with patch(
        "paysift.skew.hot_keys.checkpoint_measuring", wraps=checkpoint_measuring
    ) as spy_checkpoint:
        find_hot_keys(drop_duplicate_rows(lopsided), ["key"])
    assert (
        sum_operator_metric(
            spy_checkpoint.call_args.args[0], "Exchange", "shuffleRecordsWritten"
        )
        < NUM_ROWS / 4
    )


def test_small_lookup_is_measured_and_broadcast(spark, lopsided):
    lookup = Lookup.of(
        spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS name"), "key"
    )
    assert 100_000 < lookup.size < 110_000
    assert "BroadcastHashJoin" in get_physical_plan(join_lookups(lopsided, lookup))


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 64 * 2**20)]
)
def test_broadcast_threshold_uses_session_config(spark, setting, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_threshold(spark) == limit


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize(
    ("calculation", "arguments"),
    [
        ("with_previous", ("time", ["id"], "previous")),
        ("with_total_before", (["value", "id"], "total")),
        ("with_largest_so_far", (["value", "id"], "largest")),
        ("with_rank", ("value", "rank")),
        ("summary", ({}, ["time", "value"])),
        ("with_summary", ({}, ["value"])),
    ],
)
def test_range_partitioned_groups_match_standard_windows(
    grouped, large_scale_plans, keys, calculation, arguments
):
    if calculation in ("with_total_before", "with_largest_so_far"):
        arguments = (arguments[0], col("time"), arguments[1])
    actual, expected = (
        getattr(strategy(keys), calculation)(grouped, *arguments)
        for strategy in (RangePartitionedGroups, SinglePartitionGroups)
    )
    assert_same_table(actual, expected)


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).lognormal(12, 4, 30_000),
        np.arange(30_000.0),
        np.repeat([1.0, 2.0, 5.0, 9.0], 2500),
        1e9 + np.random.default_rng(2).integers(0, 50, 10_000) * 1e-6,
        np.full(500, -3.5),
    ],
    ids=["heavy tail", "sorted", "ties at the quartiles", "narrow range", "constant"],
)
def test_multi_pass_quantiles_are_exact(spark, large_scale_plans, values):
    distribution = Distribution(spark.createDataFrame(pa.table({"value": values})))
    quartiles = distribution.summary({}, ["value"]).first().value_quartiles
    actual = [*quartiles, *(distribution.quantile("value", p) for p in (0, 0.99, 1))]
    assert actual == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75, 0, 0.99, 1]), rel=1e-15, abs=0
    )
