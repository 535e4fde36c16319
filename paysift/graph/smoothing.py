"""Per-iteration calculations for ``paysift.graph.layout``, supporting both Spark columns and NumPy arrays.

``backend`` is the module that provides the matching functions: ``pyspark.sql.functions`` or ``numpy``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from types import ModuleType
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from paysift.columns import COMPANY
from paysift.graph.components import COMPONENT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Values = TypeVar("Values")

# A component's root mean square radius, and a node's maximum distance from the centre as a multiple of that radius.
RADIUS, REACH = 2**15, 2
# Step size towards a node's neighbours. At 2/3 or above, a star graph would oscillate.
_ATTRACTION = 0.65
# Weight of a small fixed per-node offset, which separates nodes with identical neighbours.
_JITTER = 0.08


def compute_next_position(
    position: Values, neighbour_sum: Values, offset: Values, degree: Values
) -> Values:
    """Compute a node's next position on one axis from the sum of its neighbours' positions."""
    return (1 - _ATTRACTION) * position + (
        _ATTRACTION * neighbour_sum + _JITTER * offset
    ) / degree


def compute_shape_stats(
    x: Values, y: Values, mean: Callable[[Values], Values], backend: ModuleType
) -> dict[str, Values]:
    """Compute a component's centroid, regression slope and spread, using ``mean`` to average over its nodes."""
    centre_x, centre_y = mean(x), mean(y)
    # Add 1 to avoid division by zero for a two-node component, which spans only one dimension.
    variance = mean(x * x) - centre_x**2 + 1
    covariance = mean(x * y) - centre_x * centre_y
    return {
        "centre_x": centre_x,
        "centre_y": centre_y,
        "slant": covariance / variance,
        "width": backend.sqrt(2 * variance),
        "height": backend.sqrt(
            2 * (mean(y * y) - centre_y**2 + 1 - covariance**2 / variance)
        ),
    }


def normalize_positions(
    x: Values, y: Values, stats: Mapping[str, Values], backend: ModuleType
) -> tuple[Values, Values]:
    """Centre each component, decorrelate its axes, scale them to equal variance and pull outliers inwards."""
    dx = x - stats["centre_x"]
    dy = y - stats["centre_y"]
    x = dx / stats["width"]
    y = (dy - stats["slant"] * dx) / stats["height"]
    scale = RADIUS / backend.sqrt(backend.hypot(1.0, (x * x + y * y) / REACH**2))
    return x * scale, y * scale


def smooth_in_task(nodes: pa.Table, edges: pa.Table, rounds: int) -> pa.Table:
    """Run all smoothing iterations in one task and return the node positions. The input must hold whole components."""
    src, dst = (
        pc.index_in(edges[endpoint], nodes[COMPANY].combine_chunks()).to_numpy()
        for endpoint in ("src", "dst")
    )
    node_idx = np.concatenate([src, dst])
    neighbour_idx = np.concatenate([dst, src])
    component_idx = pc.index_in(
        nodes[COMPONENT], pc.unique(nodes[COMPONENT])
    ).to_numpy()
    degree, *offsets = (nodes[name].to_numpy() for name in ("degree", "own_x", "own_y"))
    component_sizes = np.bincount(component_idx)[component_idx]

    def sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(nodes), np.int64)
        np.add.at(totals, groups, values)
        return totals

    def normalize(*positions: np.ndarray) -> list[np.ndarray]:
        x, y = (coords.astype(np.int64) for coords in positions)
        stats = compute_shape_stats(
            x,
            y,
            lambda values: sum_by_group(component_idx, values)[component_idx]
            / component_sizes,
            np,
        )
        return [
            coords.astype(np.int64) for coords in normalize_positions(x, y, stats, np)
        ]

    positions = normalize(*offsets)
    for _ in range(rounds):
        positions = normalize(
            *(
                compute_next_position(
                    coords,
                    sum_by_group(node_idx, coords[neighbour_idx]),
                    offset,
                    degree,
                )
                for coords, offset in zip(positions, offsets)
            )
        )
    return pa.table(
        {
            COMPANY: nodes[COMPANY],
            COMPONENT: nodes[COMPONENT],
            "x": positions[0],
            "y": positions[1],
        }
    )
