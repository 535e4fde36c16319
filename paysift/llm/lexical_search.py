"""Exact BM25 document ranking for text queries, using integer scores.

A score is the dot product of two sparse vectors: the query's term weights and the document's saturated term
frequencies. Documents are indexed within their input partitions, in size-bounded shards with one ball tree each (see
``ball_trees``). Neither texts nor postings are shuffled, so even a term that appears in every document causes no skew.

A search broadcasts the queries in size-bounded blocks. Each task runs a block against its shards, uses hits from
earlier shards to prune later ones, and emits only its top-k documents per query. A fraction of the shards, the probe
shards, is searched first. Each query's k-th score from that pass is the minimum score for all remaining tasks. This
threshold grows with the corpus and lets those tasks prune from the root node, so most of them emit nothing.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are compared by value,
never by hash.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    desc,
    floor,
    inline,
    log,
    octet_length,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from paysift.llm.ball_trees import (
    BallTree,
    SparseRows,
    TopScores,
    build_ball_tree,
    expand_ranges,
)
from paysift.llm.blocks import (
    BLOCK_BYTES,
    texts_to_bytes,
    map_blocks,
    bytes_to_texts,
    split_words,
)
from paysift.llm.corpus import select_valid_documents
from paysift.operators.frames import create_literal_df, union_all
from paysift.session import shuffle_partitions
from paysift.skew.groups import Groups, apply_per_group
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.folders import Folder
from paysift.sources.workspace import (
    checkpoint,
    checkpoint_measuring,
    estimated_bytes,
    stored_copy,
)

_TERM_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
_SHARD_SCHEMA = "ids array<long>, radius array<double>, terms array<string>, holders array<int>, positions binary, impacts binary"
_HIT_SCHEMA = "item_id long, doc_id long, score long"
# Postings are packed as binary because Spark would process an array column element by element.
_POSTING_DTYPE = np.dtype("<i4")
# Per-query and per-term overhead in a query block, excluding the term text.
_QUERY_BYTES, _ENTRY_BYTES = 1024, 16
_PROBE_FRACTION = 1 / 16
_MANIFEST = "index.json"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and length normalization (b, in percent)."""

    saturation: int = 12
    length_share: int = 25

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_share <= 100:
            raise ValueError(
                "The saturation must not be negative, and the share of length is a percentage."
            )

    def damping(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return the term frequency that gives half the maximum impact for each document length, in thousandths."""
        length_norm = (
            self.length_share * doc_lengths.astype(object) * documents // terms
        )
        return self.saturation * (
            100 - self.length_share + length_norm.astype(np.int64)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted, sharded index of all documents with at least one term. ``documents`` is their count.

    Each row of ``shards`` holds the document ``ids`` in tree order, each node's ``radius``, and the shard's ``terms``.
    Postings are ordered by term, and ``holders`` gives each term's number of ``positions`` and ``impacts``. Shards in
    the same file share a ``draw`` value, and those with ``draw <= last_scout`` are the probe shards. This lets each
    search pass skip the other's files.
    """

    shards: DataFrame
    documents: int
    last_scout: int

    def passes(self) -> tuple[DataFrame, DataFrame]:
        """Return the probe shards and the remaining shards."""
        is_probe = col("draw") <= self.last_scout
        return self.shards.where(is_probe), self.shards.where(~is_probe)


def build_lexical_index(
    docs: DataFrame,
    bm25: Bm25 = Bm25(),
    shard_bytes: int = 4 * 2**20,
    leaf_rows: int = 32,
    path: str | None = None,
) -> LexicalIndex:
    """Index every row that has an id. Shard and leaf sizes affect performance only, never the results.

    Null texts and texts without terms are excluded from the index and its statistics. Duplicate rows are indexed as
    separate documents.

    By default the index lasts until the application ends. Pass ``path`` to persist it for ``open_lexical_index``. An
    existing index is never overwritten, but an interrupted build can be retried.
    """
    if leaf_rows < 2:
        raise ValueError("A leaf needs room for two documents.")
    folder = Folder(docs.sparkSession, str(path)) if path else None
    if folder and (folder / _MANIFEST).exists():
        raise FileExistsError(f"{path} already holds an index.")
    texts = select_valid_documents(docs)
    block_stats = map_blocks(texts, "documents long, terms long", _compute_block_stats)
    num_docs, num_terms = block_stats.agg(
        *(zeroifnull(F.sum(name)) for name in block_stats.columns)
    ).first()
    index_block = partial(
        _index_block,
        partial(bm25.damping, documents=num_docs, terms=num_terms),
        leaf_rows,
    )
    shards = map_blocks(texts, _SHARD_SCHEMA, index_block, block_bytes=shard_bytes)
    shards = shards.withColumn("draw", F.hash(spark_partition_id()))
    shards_dir = f"shards-{uuid.uuid4().hex}"
    shards = (
        (folder / shards_dir).write(shards)
        if folder
        else stored_copy(shards, "lexical-index")
    )
    # Many input splits can be empty, so choose the probe shards from the files that were actually written.
    [probe_cutoff] = shards.agg(
        zeroifnull(percentile_approx("draw", _PROBE_FRACTION))
    ).first()
    if folder:
        manifest = {
            "shards": shards_dir,
            "documents": num_docs,
            "last_scout": probe_cutoff,
        }
        (folder / _MANIFEST).publish_text(json.dumps(manifest))
    return LexicalIndex(shards, num_docs, probe_cutoff)


def open_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index at ``path``. Neither the source documents nor the session that built it is required."""
    folder = Folder(spark, str(path))
    if not (folder / _MANIFEST).exists():
        raise FileNotFoundError(f"{path} holds no complete index.")
    manifest = json.loads((folder / _MANIFEST).read_text())
    return LexicalIndex(
        (folder / manifest["shards"]).read(),
        manifest["documents"],
        manifest["last_scout"],
    )


def search(
    index: LexicalIndex, queries: DataFrame, k: int = 20, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return the top ``k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Each occurrence of a term in a query adds ``floor(1000 ln((2N + 2) / (2 df + 1)))`` to its weight. Only positive
    scores are returned, so a query may get fewer than ``k`` rows or none. Ties are broken by ascending ``doc_id``.

    ``queries`` must have ``item_id`` and ``text`` columns. Null ids are dropped, and duplicate ids are resolved by
    taking the maximum text. Each broadcast is limited to ``block_bytes`` plus one query.
    """
    if k < 1:
        raise ValueError("Ask for at least one document.")
    query_vectors, num_blocks = _assign_query_blocks(
        _build_query_vectors(index, queries), block_bytes
    )
    empty_hits = _rank_top_k(
        create_literal_df(queries.sparkSession, [], _HIT_SCHEMA), k
    )
    results, (probe_shards, remaining_shards) = [empty_hits], index.passes()
    for block_id in range(num_blocks):
        block = query_vectors.where(col("block") == block_id)
        results.append(
            _update_top_k(
                _update_top_k(empty_hits, probe_shards, block, k),
                remaining_shards,
                block,
                k,
            )
        )
    return union_all(results)


def _update_top_k(
    current_hits: DataFrame, shards: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Run one block of ``queries`` against unsearched ``shards``, merge with ``current_hits`` and keep the top k."""
    thresholds = current_hits.where(col("rank") == k).select(
        "item_id", col("score").alias("floor")
    )
    queries_with_thresholds = queries.join(thresholds, "item_id", "left").fillna(
        {"floor": 1}
    )
    block = queries.sparkSession.sparkContext.broadcast(
        queries_with_thresholds.toArrow()
    )
    try:
        candidates = shards.mapInArrow(partial(_search_shards, block, k), _HIT_SCHEMA)
        return checkpoint(_rank_top_k(candidates.union(current_hits.drop("rank")), k))
    finally:
        block.destroy()


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        col("rank") <= k
    )


def _build_query_vectors(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Build a sparse vector per ``item_id``, with ``entries`` of ``term`` and ``weight`` for its indexed terms."""
    grouped = queries.where(col("item_id").isNotNull()).groupBy(
        col("item_id").cast("long").alias("item_id")
    )
    # The session's shuffle partition count is sized for the corpus and would launch a Python task per few queries.
    partitions = min(
        1 + estimated_bytes(queries) // BLOCK_BYTES,
        shuffle_partitions(queries.sparkSession),
    )
    texts = grouped.agg(F.max("text").cast("string").alias("text")).coalesce(partitions)
    query_terms = checkpoint(
        map_blocks(texts, "item_id long, term string, uses long", _extract_query_terms)
    )

    doc_freqs = index.shards.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    matched = join_lookups(
        doc_freqs,
        Lookup.of(query_terms.select("term").distinct().coalesce(partitions), "term"),
        how="left_semi",
    )
    idf = floor(
        1000 * log((2 * index.documents + 2) / (2 * F.sum("holders") + 1))
    ).alias("rarity")
    weighted = join_lookups(
        query_terms,
        Lookup.of(matched.groupBy("term").agg(idf).where("rarity > 0"), "term"),
        how="inner",
    )
    entry = struct("term", (col("uses") * col("rarity")).alias("weight"))
    return (
        weighted.groupBy("item_id")
        .agg(collect_list(entry).alias("entries"))
        .coalesce(partitions)
    )


def _assign_query_blocks(vectors: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each query a ``block`` number, and return the checkpointed queries and the block count."""
    size = (
        _QUERY_BYTES
        + _ENTRY_BYTES * F.size("entries")
        + octet_length(array_join("entries.term", ""))
    )

    def assign_blocks(df: DataFrame, groups: Groups) -> DataFrame:
        with_offsets = groups.with_total_before(df, ["item_id"], size, "offset")
        return with_offsets.select(
            *df.columns, floor(col("offset") / block_bytes).alias("block")
        )

    checkpointed, metrics = checkpoint_measuring(
        apply_per_group(vectors, [], assign_blocks),
        blocks=zeroifnull(F.max("block") + 1),
    )
    return checkpointed, metrics["blocks"]


def _count_terms(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary of ``texts`` and the term frequencies of each text."""
    data, offsets = texts_to_bytes(texts)
    terms, rows = split_words(bytes_to_texts(_TERM_BYTES[data], offsets))
    encoded = terms.dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    flat_indices, counts = np.unique(
        rows * vocab_size + encoded.indices.to_numpy(), return_counts=True
    )
    return encoded.dictionary.cast(pa.string()), SparseRows(
        *np.divmod(flat_indices, vocab_size), counts
    )


def _compute_block_stats(block: pa.RecordBatch) -> list:
    data, offsets = texts_to_bytes(block["text"])
    in_term = np.insert(_TERM_BYTES[data] != 32, offsets[:-1], False)
    term_starts = np.flatnonzero(in_term[1:] > in_term[:-1])
    doc_lengths = np.diff(
        np.searchsorted(term_starts, offsets + np.arange(len(offsets)))
    )
    return [[np.count_nonzero(doc_lengths)], [len(term_starts)]]


def _extract_query_terms(block: pa.RecordBatch) -> list:
    terms, counts = _count_terms(block["text"])
    return [block["item_id"].take(counts.row), terms.take(counts.term), counts.value]


def _index_block(
    damping: Callable[[np.ndarray], np.ndarray], leaf_rows: int, block: pa.RecordBatch
) -> list:
    terms, counts = _count_terms(block["text"])
    if not len(terms):
        return [[]] * 6
    doc_lengths = np.bincount(counts.row, counts.value, len(block)).astype(np.int64)
    counts = counts.only(doc_lengths > 0)
    ids = block["doc_id"].to_numpy()[doc_lengths > 0]
    impacts = (
        10**9
        * counts.value
        // (1000 * counts.value + damping(doc_lengths[doc_lengths > 0])[counts.row])
    )

    order, radius = build_ball_tree(
        SparseRows(counts.row, counts.term, impacts), len(ids), len(terms), leaf_rows
    )
    positions = np.argsort(order)[counts.row]
    term_order = np.argsort(counts.term * len(ids) + positions)
    list_columns = (
        pa.ListArray.from_arrays([0, len(items)], items)
        for items in (ids[order], radius, terms)
    )
    packed_postings = (
        [values[term_order].astype(_POSTING_DTYPE).tobytes()]
        for values in (positions, impacts)
    )
    return [
        *list_columns,
        [np.bincount(counts.term).astype(np.int32)],
        *packed_postings,
    ]


def _search_shards(
    block: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = block.value["entries"].combine_chunks()
    (terms, weights), query_idx = (
        entries.flatten().flatten(),
        pc.list_parent_indices(entries).to_numpy(),
    )
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    top_k = TopScores(len(entries), k, block.value["floor"].to_numpy())
    # Sort by term so that adjacent entries read adjacent postings.
    term_order = np.argsort(terms.indices.to_numpy(), kind="stable")
    queries = SparseRows(
        query_idx[term_order],
        terms.indices.to_numpy().astype(np.int64)[term_order],
        weights[term_order],
    )
    for batch in batches:
        for shard in batch.to_struct_array():
            top_k.search(_load_shard_tree(terms.dictionary, shard), queries)
    query_idx, hit_idx = np.nonzero(top_k.scores)
    hits = [
        block.value["item_id"].to_numpy()[query_idx],
        top_k.ids[query_idx, hit_idx],
        top_k.scores[query_idx, hit_idx],
    ]
    yield pa.RecordBatch.from_arrays(hits, ["item_id", "doc_id", "score"])


def _load_shard_tree(terms: pa.Array, shard: pa.StructScalar) -> BallTree:
    """Load a shard's ball tree with only the postings for ``terms``, using indices into ``terms`` as term ids."""
    term_ids = (
        pc.index_in(shard["terms"].values, terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    matched = np.flatnonzero(term_ids >= 0)
    matched = matched[np.argsort(term_ids[matched])]
    offsets = np.cumsum(np.append(0, shard["holders"].values))
    match_idx, posting_idx = expand_ranges(offsets[matched], offsets[matched + 1])
    positions, impacts = (
        np.frombuffer(shard[name].as_buffer(), _POSTING_DTYPE)[posting_idx]
        for name in ("positions", "impacts")
    )
    vectors = SparseRows(
        positions, term_ids[matched][match_idx], impacts.astype(np.int64)
    )
    return BallTree(
        shard["ids"].values.to_numpy(), vectors, shard["radius"].values.to_numpy()
    )
