"""Euclidean k-nearest-neighbour search over sharded vantage-point trees.

Each node splits its vectors at their median distance from a vantage point (Yianilos, 1993). By the triangle
inequality, a query's distance to that boundary is a lower bound on its distance to any vector on the other side.
A subtree is pruned when this bound, times ``relaxation``, exceeds the current k-th nearest distance. A relaxation
of 1 therefore gives exact results, and larger values trade recall for speed.

Every vector is assigned to the cell of its nearest pivot, and large cells are split into several shards. Each
query is first compared with a bounded sample to get an upper bound on its neighbours' distances, then routed only
to the cells within that bound. Each tree is shuffled once, and its queries are streamed through the same task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from paysift.llm.blocks import list_lengths, with_computed_column
from paysift.operators.frames import union_all
from paysift.skew.joins import Lookup, join_lookups
from paysift.sources.workspace import checkpoint, checkpoint_and_count

_LEAF_ROWS = 64
_PAIRS_PER_BATCH = 4096
_FEWEST_PIVOTS, _SAMPLED_PER_PIVOT = 8, 16
_CELL_KEYS = ("dimensions", "cell")
_SHARD_KEYS = (*_CELL_KEYS, "part")
# Relative tolerance on distance bounds, so that floating-point error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index, with one row in ``nodes`` per vector.

    A node covers a contiguous ``position`` range: its vantage point, the inner subtree, then the outer subtree.
    The vantage point's row stores the split ``radius``. The first ``pivots`` vectors of ``sample`` define the
    ``cells``, each with a shard count (``parts``) and a covering radius (``reach``). Vectors whose dimension
    matches no pivot are assigned to cell -1.
    """

    nodes: DataFrame
    cells: Lookup
    sample: pa.Array
    pivots: int


def build_index(
    vectors: DataFrame, shard_rows: int = 65_536, max_sample: int = 4096
) -> VantageIndex:
    """Build an index over ``vec_id`` and ``embedding``, with up to about ``shard_rows`` rows per shard.

    Pivots come from at most ``max_sample`` vectors, sampled by id hash. Both indexing and search ignore rows whose
    id or vector is null, or whose vector is empty, all zero or has a null or non-finite component.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    valid_df, count = checkpoint_and_count(_filter_valid_vectors(vectors))
    num_pivots = max(math.ceil(count / shard_rows), _FEWEST_PIVOTS)
    sample_size = min(num_pivots * _SAMPLED_PER_PIVOT, max_sample)
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    # Prefilter so that each partition does not send a full sample to the single task that applies the global limit.
    sample_df = (
        valid_df.where(sample_key * count <= 2 * sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    sample = sample_df.toArrow()["embedding"].combine_chunks()
    num_pivots = min(num_pivots, len(sample))

    assign_cells = partial(
        _assign_cells, vectors.sparkSession.sparkContext.broadcast(sample[:num_pivots])
    )
    assigned = with_computed_column(
        valid_df, "home", "struct<cell: long, reach: double>", assign_cells, "embedding"
    )
    assigned = checkpoint(assigned.select(*valid_df.columns, "home.*"))
    cell_stats = ceil(F.count("*") / shard_rows).alias("parts"), F.max("reach").alias(
        "reach"
    )
    cells = Lookup.of(assigned.groupBy(*_CELL_KEYS).agg(*cell_stats), *_CELL_KEYS)
    salt = pmod(F.hash("vec_id"), "parts").alias("part")
    sharded = join_lookups(assigned.drop("reach"), cells).select(
        *valid_df.columns, "cell", salt
    )
    schema = f"{sharded.schema.toNullable().toDDL()}, position long, radius double"
    return VantageIndex(
        checkpoint(sharded.groupBy(*_SHARD_KEYS).applyInArrow(_build_tree, schema)),
        cells,
        sample,
        num_pivots,
    )


def nearest_neighbours(
    index: VantageIndex,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 2.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the ``k`` nearest neighbours found per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision distance, with ties broken by ascending ``vec_id``. Candidates must have the
    query's dimension and a different id, so a query with fewer than ``k`` candidates returns fewer rows.
    Each task holds one tree and at most ``block_rows`` queries at a time.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1.")
    is_query = isnull("position").alias("is_query")
    nodes_and_queries = union_all(
        [index.nodes, route_queries(index, queries, k)]
    ).select("*", is_query)
    sorted_df = nodes_and_queries.repartition(*_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS, "is_query", "position"
    )
    search = partial(_search_shards, k, relaxation, block_rows)
    candidates = sorted_df.mapInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def route_queries(index: VantageIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return one row per query and candidate shard. Shards with a true top-``k`` neighbour are never pruned."""
    pivot_cells = index.cells.table.where(col("cell") >= 0).toArrow()
    reach = np.zeros(index.pivots)
    reach[pivot_cells["cell"].to_numpy()] = pivot_cells["reach"].to_numpy()
    find_cells = partial(
        _find_candidate_cells,
        queries.sparkSession.sparkContext.broadcast(index.sample),
        reach,
        k,
    )
    routed = with_computed_column(
        _filter_valid_vectors(queries), "cell", "array<long>", find_cells, "embedding"
    )
    query_cells = join_lookups(
        routed.withColumn("cell", explode("cell")),
        index.cells,
        how="inner",
        before_shuffle=checkpoint,
    )
    exploded_salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    return query_cells.select("vec_id", "embedding", *_CELL_KEYS, exploded_salt)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``found``, or 1 if ``exact`` is empty. Use to tune relaxation."""
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    matched, total = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return matched / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    df = df.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _select_by_dimension(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vectors with dimension ``dim``, and those vectors as a matrix."""
    indices = np.flatnonzero(list_lengths(vectors) == dim)
    return indices, vectors.take(indices).flatten().to_numpy().reshape(-1, dim)


def _distance_bounds(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise distances, allowing for floating-point error."""
    sq_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    cross_terms = 2 * left @ right.T
    return tuple(
        np.sqrt(np.maximum(sq_norms * (1 + tol) - cross_terms, 0))
        for tol in (-_ROUNDING_TOLERANCE, _ROUNDING_TOLERANCE)
    )


def _assign_cells(pivots: Broadcast[pa.Array], vectors: pa.Array) -> pa.Array:
    cell = np.full(len(vectors), -1)
    reach = np.zeros(len(vectors))
    for dim in np.intersect1d(list_lengths(vectors), list_lengths(pivots.value)):
        (row_idx, points), (cell_ids, centres) = _select_by_dimension(
            vectors, dim
        ), _select_by_dimension(pivots.value, dim)
        nearest = _distance_bounds(points - centres[0], centres - centres[0])[1].argmin(
            axis=1
        )
        cell[row_idx], reach[row_idx] = cell_ids[nearest], np.linalg.norm(
            points - centres[nearest], axis=1
        )
    return pa.StructArray.from_arrays([cell, reach], ["cell", "reach"])


def _find_candidate_cells(
    sample: Broadcast[pa.Array], reach: np.ndarray, k: int, queries: pa.Array
) -> pa.Array:
    """Return each query's candidate cells. The distance bound uses ``k + 1`` samples, as one may be the query."""
    is_candidate = np.zeros((len(queries), 1 + len(reach)), bool)
    is_candidate[:, 0] = True
    for dim in np.unique(list_lengths(queries)):
        (row_idx, points), (sample_idx, sample_points) = _select_by_dimension(
            queries, dim
        ), _select_by_dimension(sample.value, dim)
        (lower, upper), cell_ids = (
            _distance_bounds(points, sample_points),
            sample_idx[sample_idx < len(reach)],
        )
        search_radius = (
            np.partition(upper, k, axis=1)[:, k : k + 1]
            if len(sample_idx) > k
            else np.inf
        )
        is_candidate[np.ix_(row_idx, 1 + cell_ids)] = ~(
            lower[:, : len(cell_ids)] - reach[cell_ids] > search_radius
        )
    query_idx, column_idx = np.nonzero(is_candidate)
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(queries) + 1)), column_idx - 1
    )


def _search_shards(
    k: int, relaxation: float, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (*_, is_query), group in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        if not is_query:
            tree = pa.Table.from_batches(batch for _, batch in group).combine_chunks()
            continue
        for _, queries in group:
            for block in pa.table(queries).to_batches(block_rows):
                yield from _BatchTreeSearch(tree, pa.table(block), k).run(
                    relaxation
                ).to_batches()


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches wherever the shard keys or ``is_query`` change, yielding those values with each slice."""
    for batch in batches:
        keys = np.array(
            [
                batch[name].cast(pa.int64()).to_numpy()
                for name in (*_SHARD_KEYS, "is_query")
            ]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(batch)]
        ):
            yield keys[:, start].tolist(), batch[start:end]


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _build_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    points = _to_embedding_matrix(shard)
    order = np.arange(len(shard))
    radius = np.zeros(len(shard))
    nodes = [(0, len(shard))]
    for start, end in nodes:
        if end - start > _LEAF_ROWS:
            # The last vector is the farthest from the parent's vantage point, and peripheral points split best.
            vantage_idx = order[end - 1]
            other_idx = order[start : end - 1].copy()
            distances = np.linalg.norm(points[other_idx] - points[vantage_idx], axis=1)
            distance_order = np.argsort(distances, kind="stable")
            order[start], order[start + 1 : end] = (
                vantage_idx,
                other_idx[distance_order],
            )
            inner, outer = _child_ranges(start, end)
            radius[start] = distances[distance_order[outer[0] - inner[0]]]
            nodes += [inner, outer]
    return (
        shard.take(order)
        .append_column("position", [np.arange(len(shard))])
        .append_column("radius", [radius])
    )


class _BatchTreeSearch:
    """Vectorised k-nearest-neighbour search of one tree for a block of queries."""

    def __init__(self, tree: pa.Table, block: pa.Table, k: int):
        self._points = _to_embedding_matrix(tree)
        self._ids = tree["vec_id"].to_numpy()
        self._radius = tree["radius"].to_numpy()
        self._queries = _to_embedding_matrix(block)
        self._query_ids = block["vec_id"].to_numpy()
        self._best = np.full((len(block), k), np.inf)
        self._best_ids = np.zeros((len(block), k), np.int64)

    def run(self, relaxation: float) -> pa.Table:
        all_query_idx = np.arange(len(self._queries))
        initial_bound = np.zeros(len(self._queries))
        # The first pass descends to each query's own leaf to seed the pruning threshold for the second pass.
        for is_first_pass in (True, False):
            self._visit(
                0,
                len(self._points),
                all_query_idx,
                initial_bound,
                is_first_pass,
                relaxation,
            )
        query_idx, rank_idx = np.nonzero(np.isfinite(self._best))
        neighbours = {
            "vec_id": self._best_ids[query_idx, rank_idx],
            "score": self._best[query_idx, rank_idx],
        }
        return pa.table({"query_id": self._query_ids[query_idx], **neighbours})

    def _visit(
        self,
        start: int,
        end: int,
        query_idx: np.ndarray,
        lower_bound: np.ndarray,
        is_first_pass: bool,
        relaxation: float,
    ):
        """Search a subtree for the queries at ``query_idx``, given a ``lower_bound`` on each one's distance to it."""
        is_active = lower_bound <= (
            0 if is_first_pass else self._best[query_idx, -1] / relaxation
        )
        query_idx = query_idx[is_active]
        lower_bound = lower_bound[is_active]
        is_leaf = end - start <= _LEAF_ROWS
        unscored_idx = query_idx if is_first_pass else query_idx[lower_bound > 0]
        if len(unscored_idx):
            self._offer(unscored_idx, slice(start, end if is_leaf else start + 1))
        if len(query_idx) and not is_leaf:
            distance = np.linalg.norm(
                self._queries[query_idx] - self._points[start], axis=1
            )
            radius = self._radius[start]
            tol = _ROUNDING_TOLERANCE * (distance + radius)
            for child, margin in zip(
                _child_ranges(start, end),
                (distance - radius, radius - distance),
                strict=True,
            ):
                self._visit(
                    *child,
                    query_idx,
                    np.maximum(lower_bound, margin - tol),
                    is_first_pass,
                    relaxation,
                )

    def _offer(self, query_idx: np.ndarray, rows: slice) -> None:
        """Prune most pairs with a matrix product, then score the rest directly to avoid precision loss."""
        queries = self._queries[query_idx]
        points = self._points[rows]
        ids = self._ids[rows]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        is_candidate = sq_norms * (
            1 - _ROUNDING_TOLERANCE
        ) - 2 * queries @ points.T <= np.square(self._best[query_idx, -1:])
        pair_queries, pair_points = np.nonzero(
            is_candidate & (self._query_ids[query_idx, None] != ids)
        )
        for start in range(0, len(pair_queries), _PAIRS_PER_BATCH):
            query_pos = pair_queries[start : start + _PAIRS_PER_BATCH]
            point_pos = pair_points[start : start + _PAIRS_PER_BATCH]
            self._merge(
                query_idx[query_pos],
                np.linalg.norm(queries[query_pos] - points[point_pos], axis=1),
                ids[point_pos],
            )

    def _merge(
        self, query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
    ) -> None:
        unique_idx = np.unique(query_idx)
        k = self._best.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(unique_idx, k)])
        distances = np.concatenate([distances, self._best[unique_idx].ravel()])
        ids = np.concatenate([ids, self._best_ids[unique_idx].ravel()])
        order = np.lexsort((ids, distances, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], unique_idx)[:, None] + np.arange(k)
        ]
        self._best[unique_idx], self._best_ids[unique_idx] = (
            distances[top_k_idx],
            ids[top_k_idx],
        )
