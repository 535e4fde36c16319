"""Reports how document filters overlap, for every order in which they could be applied.

The filters a document fails do not depend on filter order, so the corpus is scanned once and aggregated into a
contingency tensor per ``part``, with one pass/fail axis per filter. Each metric for each order is then a contraction
of that tensor with one selector vector per axis, which selects the passing documents, the failing ones or both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    contains,
    count,
    count_if,
    exists,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from paysift.llm.corpus import WORD_PATTERN, select_valid_documents
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint

# Seven filters have 5040 permutations, which produces 35,280 rows per part.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]])


def compute_text_signals(
    docs: DataFrame, part_col: str = "lang", symbols: str = "#$%&*|"
) -> DataFrame:
    """Compute the signals used by common filters for each row with a non-null id, without shuffling any text.

    Returns ``doc_id``, ``part`` (empty if null), counts of ``words``, ``distinct_words``, ``capitals`` (A to Z) and
    ``code_points``, and the flags ``has_symbol`` and ``is_copy``. ``is_copy`` is true if the text's SHA-256 matches
    that of a smaller id in any part. Words are delimited by ASCII whitespace and null text is treated as empty.
    Duplicate rows are all retained, but rows with the same id are not flagged as copies of each other.
    """
    with_part = docs.select(
        "doc_id", "text", coalesce(col(part_col).cast("string"), lit("")).alias("part")
    )
    tokenised = select_valid_documents(with_part, "part").withColumn(
        "split", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    signal_cols = {
        "words": size("split").cast("long"),
        "distinct_words": size(array_distinct("split")).cast("long"),
        "capitals": regexp_count("text", lit("[A-Z]")).cast("long"),
        "code_points": length("text").cast("long"),
        "has_symbol": exists(
            lit(list(symbols)).cast("array<string>"),
            lambda symbol: contains("text", symbol),
        ),
        "digest": unhex(sha2("text", 256)),
    }
    signals = checkpoint(
        tokenised.withColumns(signal_cols).select("doc_id", "part", *signal_cols)
    )

    id_bounds = signals.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_lookup = Lookup.of(
        id_bounds.where(col("first_id") < col("last_id")).drop("last_id"), "digest"
    )
    is_duplicate = (col("first_id") < col("doc_id")).eqNullSafe(True)
    return (
        join_lookups(signals, duplicate_lookup)
        .withColumn("is_copy", is_duplicate)
        .drop("digest", "first_id")
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    part_col: str = "part",
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute filter metrics per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps each filter's single-character name to the condition under which it removes a row. A row passes
    if the condition is null. Null parts form their own group, duplicate rows are counted separately, and empty input
    produces empty output.

    Returns these row counts:
        kept: Rows remaining after the step.
        removed: Rows removed at the step.
        redundant: Rows that fail the step's filter but were removed earlier.
        unique_fails: Rows that fail only the step's filter.
        One column per entry in ``losses``: Rows removed at the step that satisfy that condition.
        shapley: Rows the filter removes, summed over all orders. Divide by the number of orders for its Shapley value.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character."
        )
    losses = losses or {}
    bitmask = sum(
        when(failed, 2**bit).otherwise(0)
        for bit, failed in enumerate(reversed(list(filters.values())))
    )
    counts = array(count("*"), *map(count_if, losses.values()))
    cells = (
        df.groupBy(col(part_col).cast("string"), bitmask)
        .agg(counts)
        .toDF("part", "cell", "counts")
    )

    metrics = ("kept", "removed", "redundant", "unique_fails", *losses, "shapley")
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *(f"`{metric}` long" for metric in metrics),
        ]
    )
    names = list(filters), list(losses)
    return cells.groupBy("part").applyInArrow(
        lambda part_cells: _audit_part(*names, part_cells), schema
    )


def _audit_part(
    filter_names: Sequence[str], losses: Sequence[str], cells: pa.Table
) -> pa.Table:
    num_filters = len(filter_names)
    tensor = np.zeros((2**num_filters, 1 + len(losses)), np.int64)
    tensor[cells["cell"].to_numpy()] = cells["counts"].to_pylist()
    tensor = tensor.reshape(*[2] * num_filters, -1)

    orders = np.repeat(list(permutations(range(num_filters))), num_filters, axis=0)
    step = np.arange(len(orders)) % num_filters
    # Position of each filter relative to each output row's step: 0 = earlier, 1 = current, 2 = later.
    position = 1 + np.sign(np.argsort(orders) - step[:, None])

    def count_rows(earlier: int, current: int, later: int) -> np.ndarray:
        selectors = _SELECTORS[[earlier, current, later]][position]
        row_axis = num_filters
        count_axis = num_filters + 1
        operands = (
            operand
            for axis in range(num_filters)
            for operand in (selectors[:, axis], [row_axis, axis])
        )
        return np.einsum(
            tensor, [*range(num_filters), count_axis], *operands, [count_axis, row_axis]
        )

    removed, *loss_counts = count_rows(_PASS, _FAIL, _ALL)
    return pa.table(
        {
            "part": pa.repeat(cells["part"][0], len(orders)),
            "filter_order": [
                "".join(order) for order in np.array(filter_names)[orders]
            ],
            "step": pa.array(step + 1, pa.int32()),
            "kept": count_rows(_PASS, _PASS, _ALL)[0],
            "removed": removed,
            "redundant": count_rows(_ALL, _FAIL, _ALL)[0] - removed,
            "unique_fails": count_rows(_PASS, _FAIL, _PASS)[0],
            **dict(zip(losses, loss_counts, strict=True)),
            "shapley": (position == 1) @ (removed @ (position == 1)),
        }
    )
