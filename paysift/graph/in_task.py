"""Graph algorithm steps that run within a single task, each on a bounded amount of data.

Nodes are indexed in id order, so the smallest index corresponds to the smallest id by code point.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from paysift.graph.lanczos import (
    GAP_CHECK_PASSES,
    QUICK,
    THOROUGH,
    ConvergenceCriteria,
    LanczosSteps,
    second_eigenvalue_bound,
    check_spectral_gap,
    find_converged_weights,
)
from paysift.graph.parcels import packed, deserialize_messages

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_BATCH_SIZE = 1_000_000
_NO_BLOCK = -1


def relink_block(block: int, links: pa.Table) -> pa.Table:
    """Assign a parent to each node owned by this block, and propose a better parent for other nodes where possible."""
    ids, node, target = _encode_node_ids(links["node"], links["target"])
    indices = np.arange(len(ids))
    root = compute_component_labels(len(ids), node, target)

    owner_block = np.zeros(len(ids), dtype=np.int32)
    owner_block[node], owner_block[target] = (
        links["node_home"].to_numpy(),
        links["target_home"].to_numpy(),
    )
    is_local = owner_block == block
    min_local_node = np.full(len(ids), len(ids))
    np.minimum.at(min_local_node, root[is_local], indices[is_local])
    local_root = min_local_node[root]
    parent = np.where(is_local & (local_root != indices), local_root, root)

    is_adopted = links["is_adopted"].to_numpy()
    old_parent = indices.copy()
    old_parent[node[is_adopted]] = target[is_adopted]
    is_new = parent != old_parent
    columns = {
        "node": ids,
        "target": ids.take(parent),
        "root": ids.take(pa.array(root, mask=~is_local)),
    }
    block_columns = {"node_home": owner_block, "target_home": owner_block[parent]}
    return pa.table(
        {**columns, **block_columns, "is_adopted": is_local, "is_new": is_new}
    ).filter(is_local | is_new)


def first_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find components in bounded chunks of a partition's edges, and emit parent proposals to the owning blocks."""
    for batch in batches:
        chunk, row_count = [batch], len(batch)
        while (
            row_count < _EDGE_BATCH_SIZE
            and (next_batch := next(batches, None)) is not None
        ):
            chunk.append(next_batch)
            row_count += len(next_batch)
        yield from _serialize_links(
            relink_block(_NO_BLOCK, pa.Table.from_batches(chunk))
        ).to_batches()


def next_parcels(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
    """Process all incoming messages for block ``key`` and return its outgoing messages."""
    return _serialize_links(
        relink_block(key[0].as_py(), deserialize_messages(parcels["parcel"]))
    )


def roots_at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with its ``root``, from the messages of a pass that found no new links."""
    for batch in batches:
        for block, payload in zip(batch["block"], batch["parcel"], strict=True):
            links = deserialize_messages([payload])
            yield from links.select(["node", "root"]).filter(
                pc.equal(links["node_home"], block)
            ).to_batches()


def _serialize_links(links: pa.Table) -> pa.Table:
    """Serialize ``links`` into messages for their destination blocks, each with a ``new_links`` count."""
    # A parent must know its children in other blocks so it can propagate a smaller root to them.
    cross_block = links.filter(
        pc.and_(
            links["is_adopted"], pc.not_equal(links["node_home"], links["target_home"])
        )
    )
    outgoing = pa.concat_tables([links, cross_block])
    destinations = np.concatenate(
        [links["node_home"].to_numpy(), cross_block["target_home"].to_numpy()]
    )
    messages = packed(outgoing.drop_columns("is_new"), destinations)
    new_link_counts = np.bincount(destinations, outgoing["is_new"].to_numpy())[
        messages["block"].to_numpy()
    ]
    return messages.append_column(
        "new_links", pa.array(new_link_counts.astype(np.int64))
    )


def principal_eigenvector(edges: pa.Table, max_steps: int) -> pa.Table:
    """Score one ring as described in ``paysift.graph.eigenvector``. Scores are null if they do not converge."""
    ids, src, dst = _encode_node_ids(edges["src"], edges["dst"])
    rows = np.concatenate([src, dst])
    cols = np.concatenate([dst, src])
    random_vector = np.zeros(len(ids))
    budget = iter(range(max_steps))
    random_vector[rows] = np.concatenate([edges["src_draw"], edges["dst_draw"]])

    graph = _InMemoryGraph(rows, cols, np.ones(len(rows)), random_vector, budget)
    scores, is_confirmed = graph.attempt(np.sqrt(np.bincount(rows)), QUICK)
    if not is_confirmed:
        classes = _compute_node_classes(len(ids), rows, cols, budget)
        _, min_nodes, sizes = np.unique(classes, return_index=True, return_counts=True)
        (left, right), counts = np.unique(
            [classes[rows], classes[cols]], axis=1, return_counts=True
        )
        quotient = _InMemoryGraph(
            left,
            right,
            counts / np.sqrt(sizes[left] * sizes[right]),
            random_vector[min_nodes],
            budget,
        )
        scores, is_confirmed = quotient.attempt(
            np.bincount(classes, scores) / np.sqrt(sizes), THOROUGH
        )
        scores = (scores / np.sqrt(sizes))[classes]
    return pa.table(
        {
            "node": ids,
            "score": (
                np.abs(scores) if is_confirmed else pa.nulls(len(ids), pa.float64())
            ),
        }
    )


def strong_components(arrows: pa.Table) -> pa.Table:
    """Label a small graph's nodes on cycles with their strongly connected component's smallest id (Tarjan, 1972)."""
    ids, src, dst = _encode_node_ids(arrows["src"], arrows["dst"])
    pending_successors = [[] for _ in range(len(ids))]
    for source, target in zip(src.tolist(), dst.tolist(), strict=True):
        pending_successors[source].append(target)

    # A node's ``lowlink`` is the lowest stack index it can reach, or infinity once it is off the stack.
    lowlink, stack, members, roots = {}, [], [], []
    for start in range(len(ids)):
        path = [] if start in lowlink else [start]
        while path:
            node = path[-1]
            if node not in lowlink:
                lowlink[node] = len(stack)
                stack.append(node)
            elif not pending_successors[node]:
                if stack[index := lowlink[path.pop()]] == node:
                    component, stack[index:] = stack[index:], []
                    lowlink.update(dict.fromkeys(component, np.inf))
                    if len(component) > 1:
                        members += component
                        roots += [min(component)] * len(component)
            elif pending_successors[node][-1] in lowlink:
                lowlink[node] = min(
                    lowlink[node], lowlink[pending_successors[node].pop()]
                )
            else:
                path.append(pending_successors[node][-1])
    return pa.table(
        {
            "node": ids.take(np.array(members, int)),
            "root": ids.take(np.array(roots, int)),
        }
    )


def breadth_first(edges: pa.Table) -> pa.Table:
    """Run BFS from a small component's labelled nodes. Return newly reached nodes with distance and smallest label."""
    adjacency, labels = defaultdict(list), {}
    for edge in edges.to_pylist():
        for from_col, to_col in (("src", "dst"), ("dst", "src")):
            adjacency[edge[from_col]].append(edge[to_col])
            if edge[f"{from_col}_label"] is not None:
                labels[edge[from_col]] = edge[f"{from_col}_label"]
    # Seeding the queue in label order keeps it sorted by label within each level.
    queue = [
        {"node": node, "steps": 0, "label": labels[node]}
        for node in sorted(labels, key=labels.get)
    ]
    visited = set(labels)
    for current in queue:
        unvisited = [node for node in adjacency[current["node"]] if node not in visited]
        visited.update(unvisited)
        queue.extend(
            {**current, "node": node, "steps": current["steps"] + 1}
            for node in unvisited
        )
    schema = pa.schema({"node": pa.string(), "steps": pa.int32(), "label": pa.string()})
    return pa.Table.from_pylist(queue[len(labels) :], schema)


class _InMemoryGraph:
    """A weighted graph backed by NumPy arrays. The Lanczos basis is recomputed on demand rather than stored."""

    def __init__(
        self,
        src: np.ndarray,
        dst: np.ndarray,
        weights: np.ndarray,
        random_vector: np.ndarray,
        budget: Iterator[int],
    ):
        self._here = src
        self._there = dst
        self._weights = weights
        self._draws = random_vector
        self._budget = budget

    def attempt(
        self, start: np.ndarray, criteria: ConvergenceCriteria
    ) -> tuple[np.ndarray, bool]:
        """Return a refined estimate of the principal eigenvector and whether it is confirmed."""
        weights = find_converged_weights(self._steps(start, start, 0.0), criteria.aim)
        if weights is None:
            return start, False
        estimate = sum(
            weight * step[0]
            for weight, step in zip(weights, self._iterate(start, start, 0.0))
        )
        estimate /= np.linalg.norm(estimate)
        eigenvalue, residual = next(self._steps(estimate, estimate, 0.0), (0.0, np.inf))
        if self._gap_is_proven(
            np.abs(estimate).argmax(), second_eigenvalue_bound(eigenvalue, residual)
        ):
            return estimate, True
        deflated_steps = self._steps(self._draws, estimate, eigenvalue)
        return estimate, bool(
            check_spectral_gap(
                deflated_steps, eigenvalue, residual, len(estimate), criteria.patience
            )
        )

    def _gap_is_proven(self, top_node: int, upper_bound: float) -> bool:
        subgraph_mask = np.arange(len(self._draws)) != top_node
        current = subgraph_mask.astype(float)
        for _ in range(GAP_CHECK_PASSES):
            product = np.bincount(self._here, self._weights * current[self._there])
            if (
                np.max(product[subgraph_mask] / current[subgraph_mask], initial=0)
                < upper_bound
            ):
                return True
            current = np.sqrt(current * (current + product))
        return False

    def _steps(
        self, start: np.ndarray, deflation_vector: np.ndarray, eigenvalue: float
    ) -> LanczosSteps:
        return (
            step[1:]
            for _, step in zip(
                self._budget, self._iterate(start, deflation_vector, eigenvalue)
            )
        )

    def _iterate(
        self, start: np.ndarray, deflation_vector: np.ndarray, eigenvalue: float
    ):
        previous = 0.0
        current = start / np.linalg.norm(start)
        beta = 0.0
        while True:
            residual = np.bincount(self._here, self._weights * current[self._there])
            residual -= (
                beta * previous
                + eigenvalue * (deflation_vector * current).sum() * deflation_vector
            )
            alpha = float((current * residual).sum())
            residual -= alpha * current
            beta = float(np.sqrt((residual * residual).sum()))
            yield current, alpha, beta
            previous, current = current, residual / beta


def _compute_node_classes(
    node_count: int, src: np.ndarray, dst: np.ndarray, budget: Iterator[int]
) -> np.ndarray:
    """Compute the node classes of ``paysift.graph.refinement``, stopping early if the round ``budget`` runs out."""
    classes = np.zeros(node_count, int)
    rng = np.random.default_rng(0)
    for _ in budget:
        self_hash, neighbour_hash = rng.integers(
            2**64, size=(2, classes.max() + 1), dtype=np.uint64
        )
        signature = self_hash[classes]
        np.add.at(signature, src, neighbour_hash[classes[dst]])
        refined = np.unique(signature, return_inverse=True)[1]
        if refined.max() == classes.max():
            break
        classes = refined
    return classes


def _encode_node_ids(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.chunked_array(left.chunks + right.chunks)
    ids = pc.unique(endpoints).sort()
    return ids, *pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)


def compute_component_labels(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``node_count`` nodes with the smallest node index in its connected component."""
    root = np.arange(node_count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root
