"""Incrementally update stored tables from numbered deliveries of play counts.

Each delivery is committed atomically. Jobs skip deliveries that are already committed, so reruns
are idempotent and an interrupted job resumes at the first uncommitted delivery. A backlog is
partitioned by delivery in a single pass rather than scanned once per delivery.

Each commit records its delivery's checksum. A delivery that is resent with different rows is rejected,
because skipping it would lose the new rows and reprocessing it would double-count the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.concurrency import run_concurrently
from tastemill.errors import ConflictError, JobError
from tastemill.operators.dictionaries import (
    ENTRY_SCHEMA,
    Dictionaries,
    build_new_entries,
)
from tastemill.operators.play_profiles import (
    SKETCH_SCHEMA,
    build_delivery_sketches,
    estimate_distinct_counts,
)
from tastemill.operators.plays import (
    PAIR_KEY,
    TOTALS_SCHEMA,
    to_totals_schema,
    validate_triplets,
    combine_totals,
    filter_complete_triplets,
)
from tastemill.plans.restarts import checksum
from tastemill.sources.merged_table import UpsertTable
from tastemill.sources.records import accepted, get_rejected_rows
from tastemill.sources.scratch import release, stage
from tastemill.sources.store import VersionedStore

MAX_DELIVERIES = 100_000


def extend_dictionaries(triplets: DataFrame, path: str) -> DataFrame:
    """Assign the next available indexes to each delivery's new users and songs, and return all stored entries."""
    store = VersionedStore(triplets.sparkSession, path)
    pending = _get_pending_checksums(triplets, store)
    if pending:
        existing_dictionaries = Dictionaries.unstacked(
            store.union("entries", ENTRY_SCHEMA)
        )
        new_triplets = filter_complete_triplets(
            triplets.filter(col("delivery").isin(*pending))
        )
        new_entries = stage(
            build_new_entries(new_triplets, existing_dictionaries).stacked(),
            "first_delivery",
        )
        for delivery in pending:
            with store.commit(_format_delivery_label(delivery)) as version:
                version.write(
                    "entries", new_entries.filter(col("first_delivery") == delivery)
                )
                version.write_note("batch", {delivery: pending[delivery]})
        release(new_entries)
    return store.union("entries", ENTRY_SCHEMA)


def merge_play_totals(triplets: DataFrame, path: str) -> DataFrame:
    """Add each delivery's plays to the totals per user and song, and return the stored totals.

    Incomplete rows are written to the ``quarantine`` table in their delivery's commit.
    """
    totals = UpsertTable(triplets.sparkSession, path, TOTALS_SCHEMA, combine_totals)
    pending = _get_pending_checksums(triplets, totals.store)
    if pending:
        validated = validate_triplets(triplets.filter(col("delivery").isin(*pending)))
        updates, rejected = run_concurrently(
            triplets.sparkSession,
            lambda: stage(
                to_totals_schema(
                    accepted(validated).select(*PAIR_KEY, "plays", "delivery")
                ),
                "delivery",
            ),
            lambda: stage(get_rejected_rows(validated), "delivery"),
        )
        for delivery in pending:
            in_delivery = col("delivery") == delivery
            metadata = {delivery: pending[delivery]}
            totals.merge(
                _format_delivery_label(delivery),
                updates.filter(in_delivery).drop("delivery"),
                metadata,
                quarantine=rejected.filter(in_delivery),
            )
        release(updates, rejected)
    return totals.read()


def summarise_deliveries(triplets: DataFrame, path: str) -> DataFrame:
    """Store sketches for new deliveries, and estimate distinct counts from all stored sketches."""
    store = VersionedStore(triplets.sparkSession, path)
    if pending := _get_pending_checksums(triplets, store):
        with store.commit("sketches") as version:
            version.write(
                "sketches",
                build_delivery_sketches(
                    triplets.filter(col("delivery").isin(*pending))
                ),
            )
            version.write_note("batch", pending)
    return estimate_distinct_counts(store.union("sketches", SKETCH_SCHEMA))


def _get_pending_checksums(
    triplets: DataFrame, store: VersionedStore
) -> dict[int, str]:
    """Return the checksums of deliveries not yet committed to ``store``, in ascending delivery order."""
    checksums = dict(
        triplets.groupBy("delivery")
        .agg(checksum("user_id", "song_id", "plays"))
        .take(MAX_DELIVERIES + 1)
    )
    if len(checksums) > MAX_DELIVERIES:
        raise JobError(
            f"a run takes {MAX_DELIVERIES} deliveries at most; hand them in in parts"
        )
    if None in checksums:
        raise JobError(
            "some triplets have no delivery number, without which they cannot be taken exactly once"
        )
    labels = {"sketches", *map(_format_delivery_label, checksums)}
    commit_metadata = (
        version.read_note("batch")
        for version in store.versions
        if version.label in labels
    )
    committed = {
        int(delivery): digest
        for metadata in commit_metadata
        for delivery, digest in metadata.items()
    }
    if conflicts := sorted(
        delivery
        for delivery in checksums.keys() & committed
        if checksums[delivery] != committed[delivery]
    ):
        raise ConflictError(
            f"deliveries {conflicts} were taken with other rows; send late rows as a new delivery"
        )
    return {
        delivery: checksums[delivery]
        for delivery in sorted(checksums.keys() - committed.keys())
    }


def _format_delivery_label(delivery: int) -> str:
    return f"delivery-{delivery}"
