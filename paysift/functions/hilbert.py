"""Hilbert curve encoding, which indexes a square grid so that nearby indices map to nearby cells.

Any ``4^k`` consecutive indices starting at a multiple of ``4^k`` cover a square.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_get,
    lit,
    sequence,
    shiftright,
    struct,
)

_BITS = 24

# Lookup tables for the curve's four orientations: the quadrants (2 * x + y) in traversal order, and the curve's
# orientation within each of those quadrants.
_QUADRANTS = [[0, 1, 3, 2], [3, 1, 0, 2], [3, 2, 0, 1], [0, 2, 3, 1]]
_ORIENTATIONS = [[3, 0, 0, 1], [2, 1, 1, 0], [1, 2, 2, 3], [0, 3, 3, 2]]


def hilbert_encode(x: Column, y: Column) -> Column:
    """Return the Hilbert index of a cell. Both coordinates must be below ``2^24``."""

    def encode_level(state: Column, bit: Column) -> Column:
        quadrant = 2 * bit_get(x, bit) + bit_get(y, bit)
        digit = (array_position(lit(_QUADRANTS)[state.orientation], quadrant) - 1).cast(
            "int"
        )
        return _build_state(
            _next_orientation(state, digit), number=4 * state.number + digit
        )

    return aggregate(
        _descending_bit_positions(), _build_state(lit(0), number=lit(0)), encode_level
    ).number


def hilbert_decode(index: Column) -> Column:
    """Decode a Hilbert index into a struct of ``x`` and ``y`` coordinates."""

    def decode_level(state: Column, bit: Column) -> Column:
        digit = 2 * bit_get(index, 2 * bit + 1) + bit_get(index, 2 * bit)
        quadrant = lit(_QUADRANTS)[state.orientation][digit]
        x = 2 * state.x + shiftright(quadrant, 1)
        y = 2 * state.y + quadrant % 2
        return _build_state(_next_orientation(state, digit), x=x, y=y)

    return aggregate(
        _descending_bit_positions(),
        _build_state(lit(0), x=lit(0), y=lit(0)),
        decode_level,
    ).dropFields("orientation")


def _next_orientation(state: Column, digit: Column) -> Column:
    return lit(_ORIENTATIONS)[state.orientation][digit]


def _build_state(orientation: Column, **fields: Column) -> Column:
    return struct(
        orientation.alias("orientation"),
        *(col.cast("long").alias(name) for name, col in fields.items()),
    )


def _descending_bit_positions() -> Column:
    return sequence(lit(_BITS - 1), lit(0))
