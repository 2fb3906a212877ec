"""Column expressions for vectors.

A dense vector is an ``array<double>``. A sparse vector is a ``struct<indices, values>`` of two
arrays, sorted by ascending index.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    expr,
    forall,
    greatest,
    inline,
    lit,
    sqrt,
    transform,
)

from tastemill.functions.evaluation import let


def dot(left: str, right: str, width: int, start: int = 0) -> Column:
    """Compute the dot product of two dense vector columns from index ``start``, unrolled to allow codegen."""
    return (
        expr(
            " + ".join(
                f"`{left}`[{dim}] * `{right}`[{dim}]"
                for dim in range(start, start + width)
            )
        )
        + 0.0
    )


def l2_norm(vector_col: str, width: int) -> Column:
    """Compute the L2 norm of a dense vector column."""
    return sqrt(dot(vector_col, vector_col, width))


def zeros(width: int) -> Column:
    """Return a dense zero vector."""
    return array_repeat(lit(0.0), width)


def is_zero(vector_col: str) -> Column:
    """Check whether all elements of a dense vector column are 0."""
    return forall(vector_col, lambda value: value == 0)


def is_finite(values: Column) -> Column:
    """Check that an array has no null, NaN or infinite elements."""
    return forall(
        values, lambda value: value.isNotNull() & (F.abs(value) <= sys.float_info.max)
    )


def direction(values: Column) -> Column:
    """L2-normalise a non-zero dense vector, rescaling first to avoid overflow or underflow when squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda divisor: transform(values, lambda value: value / divisor)
        )

    def norm(values: Column) -> Column:
        return sqrt(aggregate(values, lit(0.0), lambda acc, value: acc + value * value))

    max_abs = greatest(array_max(values), -array_min(values))
    return let(divide(values, max_abs), lambda scaled: divide(scaled, norm(scaled)))


def explode_sparse(vector: Column, index_name: str, value_name: str) -> Column:
    """Explode a sparse vector into one row per entry."""
    return inline(arrays_zip(vector["indices"], vector["values"])).alias(
        index_name, value_name
    )
