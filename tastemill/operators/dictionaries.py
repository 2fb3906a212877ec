"""Dictionary encoding of user and song string ids as dense integer indexes.

Indexes are assigned in code point order of the ids, so they are deterministic across runs and clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastemill.concurrency import concurrent_map
from tastemill.operators.joins import lookup, prune_dimension
from tastemill.operators.ordering import with_position

SIDES = ("user", "song")
ENTRY_SCHEMA = "side string, raw_id string, idx bigint, first_delivery int"


class Dictionaries(NamedTuple):
    """Lookup tables: ``users`` maps ``user_id`` to ``user_idx``; ``songs`` maps ``song_id`` to ``song_idx``."""

    users: DataFrame
    songs: DataFrame

    @classmethod
    def per_side(
        cls, spark: SparkSession, build_side: Callable[[str], DataFrame]
    ) -> Dictionaries:
        """Build both dictionaries concurrently by calling ``build_side("user")`` and ``build_side("song")``."""
        return cls(*concurrent_map(spark, build_side, SIDES, len(SIDES)))

    def of(self, side: str) -> DataFrame:
        """Return the dictionary for ``side``, either ``user`` or ``song``."""
        return self[SIDES.index(side)]

    def encode(self, triplets: DataFrame, last: str = "user") -> DataFrame:
        """Add ``user_idx`` and ``song_idx`` to rows that have both ids.

        A shuffle join leaves the rows clustered by the side joined ``last``, so each of its ids is stored
        roughly once. Callers that drop the ids should join users first, to drop the long user ids early.
        """
        join_order = sorted(SIDES, key=lambda side: side == last)
        dimensions = {
            f"{side}_id": self.of(side).select(f"{side}_id", f"{side}_idx")
            for side in join_order
        }
        other_cols = (name for name in triplets.columns if name not in dimensions)
        return lookup(triplets, **dimensions).select(
            "song_id", "user_id", *other_cols, "user_idx", "song_idx"
        )

    def narrowed_to(self, triplets: DataFrame) -> Dictionaries:
        """Prune both dictionaries to the ids in ``triplets``. Unreferenced entries may remain."""
        return self.per_side(
            triplets.sparkSession,
            lambda side: prune_dimension(self.of(side), triplets, f"{side}_id"),
        )

    def stacked(self) -> DataFrame:
        """Union both dictionaries into one table of ``side``, ``raw_id`` and ``idx``."""
        users, songs = (
            self.of(side)
            .select(lit(side).alias("side"), "*")
            .withColumnsRenamed({f"{side}_id": "raw_id", f"{side}_idx": "idx"})
            for side in SIDES
        )
        return users.unionByName(songs)

    @classmethod
    def unstacked(cls, entries: DataFrame) -> Dictionaries:
        """Split ``entries`` into user and song dictionaries; the inverse of :meth:`stacked`."""
        users, songs = (
            entries.filter(col("side") == side)
            .drop("side")
            .withColumnsRenamed({"raw_id": f"{side}_id", "idx": f"{side}_idx"})
            for side in SIDES
        )
        return cls(users, songs)


def build_dictionaries(triplets: DataFrame) -> Dictionaries:
    """Assign indexes to the distinct users and songs of complete triplets."""

    def assign_indexes(side: str) -> DataFrame:
        return with_position(
            triplets.select(f"{side}_id").distinct(), [f"{side}_id"], f"{side}_idx"
        )

    return Dictionaries.per_side(triplets.sparkSession, assign_indexes)


def build_new_entries(
    triplets: DataFrame,
    existing: Dictionaries,
    next_index: Mapping[str, int] | None = None,
) -> Dictionaries:
    """Assign the next available indexes to ids in ``triplets`` missing from the materialised ``existing`` dictionaries.

    New ids are ordered by ``first_delivery`` and then by id, so indexing several deliveries in one batch
    gives the same result as indexing them sequentially. If each side's ``next_index`` is provided,
    ``existing`` is not counted and only needs to contain the entries that the triplets reference.
    """

    def assign_indexes(side: str) -> DataFrame:
        id_col, idx_col = f"{side}_id", f"{side}_idx"
        incoming_ids = triplets.groupBy(id_col).agg(
            F.min("delivery").alias("first_delivery")
        )
        new_ids = incoming_ids.join(existing.of(side), id_col, "anti")
        indexed = with_position(new_ids, ["first_delivery", id_col], idx_col)
        offset = next_index[side] if next_index else existing.of(side).count()
        return indexed.select(
            id_col, (col(idx_col) + offset).alias(idx_col), "first_delivery"
        )

    return Dictionaries.per_side(triplets.sparkSession, assign_indexes)
