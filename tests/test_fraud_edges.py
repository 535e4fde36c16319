"""The fraud graph when the companies are too many to broadcast."""

from itertools import permutations

import pytest

from paysift.graph.edges import fraud_edge_list
from paysift.queries import graphs
from paysift.session import HOT_TABLE_SETTING, session_settings
from tests.helpers import (
    companies,
    company,
    sum_operator_metric,
    payment,
    payments,
    collect_sorted_rows,
    write_data_folder,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
CLEARED_IDS = [f"c{number:02d}" for number in range(40)]
COMPANY_ROWS = [
    *map(company, [*CLEARED_IDS, "fraud"]),
    company("fraud", fraud=1),
    company("listed", fraud=None, blacklist=1),
    company("unrated", fraud=None),
    company("unchecked", blacklist=None),
]
UNCLEARED_IDS = ["fraud", "listed", "unrated", "unchecked", "stranger"]
SUSPICIOUS_PAIRS = sorted(
    [
        ("fraud", "c01"),
        ("listed", "c01"),
        *(("c00", seller) for seller in UNCLEARED_IDS),
    ]
)
BENIGN_PAIRS = [
    *permutations(CLEARED_IDS, 2),
    *((buyer, "c01") for buyer in UNCLEARED_IDS[2:]),
    ("fraud", None),
    (None, "fraud"),
]


def test_benign_pairs_are_not_shuffled(spark, tmp_path):
    rows = [payment(*pair) for pair in SUSPICIOUS_PAIRS + BENIGN_PAIRS]
    data_dir = write_data_folder(
        tmp_path, payment_transactions=rows, companies=COMPANY_ROWS
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        edges_df = graphs.fraud_graph_edges(spark, data_dir)
        assert collect_sorted_rows(edges_df) == sorted(
            tuple(sorted(pair)) for pair in SUSPICIOUS_PAIRS
        )
        assert (
            sum_operator_metric(edges_df, "Exchange", "shuffleRecordsWritten")
            < len(BENIGN_PAIRS) / 4
        )


@pytest.mark.parametrize(
    "room", ["1000000", "0"], ids=["suspects broadcast", "too many suspects"]
)
def test_edge_list_includes_every_suspicious_payment(spark, room):
    payments_df = payments(
        spark, [payment(*pair) for pair in 2 * SUSPICIOUS_PAIRS + BENIGN_PAIRS]
    )
    with session_settings(spark, {**NO_BROADCAST_SETTINGS, HOT_TABLE_SETTING: room}):
        assert collect_sorted_rows(
            fraud_edge_list(payments_df, companies(spark, COMPANY_ROWS))
        ) == sorted(2 * SUSPICIOUS_PAIRS)
