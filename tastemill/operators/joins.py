"""Fact-to-dimension joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tastemill.operators.partitioning import is_broadcastable
from tastemill.sources.scratch import stage, stage_with_metrics

HOT_SHARE = 0.005
SALTS = 128
MOST_BROADCAST_BYTES = 32 << 20

_BYTES_PER_HASHED_ROW = 40


@dataclass(frozen=True)
class JoinSide:
    """A materialised join input, with row count and size metrics collected while it was written."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> JoinSide:
        row_bytes = _estimate_bytes(struct("*"), rows.schema) + _BYTES_PER_HASHED_ROW
        staged, metrics = stage_with_metrics(
            rows, count=F.count("*"), size=F.sum(row_bytes)
        )
        return cls(staged, metrics["count"], metrics["size"] or 0)

    def part(self, transform: Callable[[DataFrame], DataFrame]) -> JoinSide:
        """Apply a filter or projection. The existing metrics remain upper bounds, so the result needs no restaging."""
        return replace(self, rows=transform(self.rows))

    def onto(
        self, facts: DataFrame, key: str, how: str = "inner", skewed: bool = False
    ) -> DataFrame:
        """Join ``facts`` to this side, using a broadcast join up to ``MOST_BROADCAST_BYTES`` and a shuffle join above it.

        If ``skewed`` is set, the shuffle join salts the hot keys of ``facts`` using :func:`lookup`.
        """
        if self.size_in_bytes <= MOST_BROADCAST_BYTES:
            return facts.join(broadcast(self.rows), key, how)
        return (
            lookup(facts, how, **{key: self.rows})
            if skewed
            else facts.join(self.rows, key, how)
        )


def lookup(
    facts: DataFrame,
    how: str = "inner",
    hot: dict | None = None,
    **dimensions: DataFrame,
) -> DataFrame:
    """Join ``facts`` to each dimension, using its keyword as the join key.

    ``how`` must be a join type that drops unmatched dimension rows: inner, left, semi or anti.

    Joins with a side below the session's broadcast threshold are left to Spark. For the rest, a single
    pass over ``facts`` finds hot keys, which account for more than ``HOT_SHARE`` of the rows. Their fact rows
    are salted across ``SALTS`` tasks, and only their dimension rows are replicated. Milder skew is left
    to adaptive query execution. Large ``facts`` are scanned twice, so materialise them if they are expensive.

    Calls on the same facts can share an initially empty ``hot`` dict, which caches the detected hot keys.
    """
    shuffle_keys = [
        key
        for key, dimension in dimensions.items()
        if not (is_broadcastable(dimension) or is_broadcastable(facts))
    ]
    hot = {} if hot is None else hot
    hot.update(find_hot_keys(facts, [key for key in shuffle_keys if key not in hot]))
    for key, dimension in dimensions.items():
        is_skewed = key in shuffle_keys and hot[key]
        facts = (
            _salted_join(facts, dimension, key, how, hot[key])
            if is_skewed
            else facts.join(dimension, key, how)
        )
    return facts


def prune_dimension(dimension: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``dimension`` to the keys in ``batch``, to avoid shuffling all of it for a small batch.

    The batch's keys are staged first so that Spark knows their actual size and broadcasts them only if they fit.
    """
    if is_broadcastable(dimension):
        return dimension
    return stage(dimension.join(stage(batch.select(key).distinct()), key, "semi"))


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return up to ``1 / HOT_SHARE`` value hashes per key column: every hot key, and possibly false positives."""
    if not keys:
        return {}
    hashes = facts.select(*(xxhash64(key).alias(key) for key in keys))
    return dict(zip(keys, hashes.freqItems(list(keys), HOT_SHARE).first()))


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, hot: list[int]
) -> DataFrame:
    # Salt by partition id rather than by row hash, so that exact duplicates are also spread across tasks.
    is_hot = xxhash64(col(key).try_cast(facts.schema[key].dataType)).isin(hot)
    salted = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % SALTS).otherwise(0)
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, SALTS - 1).otherwise(0)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of ``value`` in bytes in Spark's row format."""
    word_size = lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size * 3,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            word_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return coalesce(word_size * 2 + octet_length(value), word_size)
    return word_size
