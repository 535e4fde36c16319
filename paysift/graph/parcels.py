"""Serializes all rows that one task sends to another in a graph iteration as one compressed message (``parcel``).

In a shuffle, per-row overhead and the node id take more space than the payload. Messages are columnar and ordered by
node, so the ids can be delta-encoded.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "block int, parcel binary"


def packed(rows: pa.Table, destinations: np.ndarray) -> pa.Table:
    """Serialize ``rows``, which need a ``node`` column, into one message per destination, ordered by ``block``."""
    sorted_rows = rows.take(np.argsort(destinations, kind="stable"))
    blocks, sizes = np.unique(destinations, return_counts=True)
    payloads = [
        _serialize_rows(sorted_rows.slice(end - size, size))
        for size, end in zip(sizes, sizes.cumsum(), strict=True)
    ]
    return pa.table(
        {
            "block": pa.array(blocks, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_messages(messages: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more messages into a single table."""
    readers = (
        pq.ParquetFile(pa.BufferReader(message.as_buffer())) for message in messages
    )
    return pa.concat_tables(reader.read(use_threads=False) for reader in readers)


def packed_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate one task's (``node``, ``term``, ``block``) rows by node and yield the partial sums as messages."""
    if batches := list(batches):
        terms = pa.Table.from_batches(batches)
        partial_sums, first_indices = _sum_terms_by_node(terms)
        yield from packed(
            partial_sums, terms["block"].to_numpy()[first_indices]
        ).to_batches()


def unpacked_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all ``packed_sums`` messages for a block and yield each ``node`` with its total as ``term``."""
    if messages := [message for batch in batches for message in batch["parcel"]]:
        yield from _sum_terms_by_node(deserialize_messages(messages))[0].to_batches()


def _sum_terms_by_node(terms: pa.Table) -> tuple[pa.Table, np.ndarray]:
    nodes, first_indices, inverse_indices = np.unique(
        terms["node"].to_numpy(), return_index=True, return_inverse=True
    )
    return (
        pa.table(
            {
                "node": nodes,
                "term": np.bincount(inverse_indices, terms["term"].to_numpy()),
            }
        ),
        first_indices,
    )


def _serialize_rows(rows: pa.Table) -> bytes:
    encoding = {
        "node": (
            "DELTA_BINARY_PACKED"
            if pa.types.is_integer(rows["node"].type)
            else "DELTA_BYTE_ARRAY"
        )
    }
    sink = pa.BufferOutputStream()
    write_options = dict.fromkeys(
        ["use_dictionary", "write_statistics", "store_schema"], False
    )
    pq.write_table(
        rows, sink, compression="zstd", column_encoding=encoding, **write_options
    )
    return sink.getvalue().to_pybytes()
