"""A checkpointed table of vectors, used as input to iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tastemill.functions.hashing import uniform_hash
from tastemill.functions.vectors import is_finite
from tastemill.kernels.rows import Rows, rows_from_arrow
from tastemill.operators.ordering import sample_rows
from tastemill.operators.reductions import sum_over_tasks
from tastemill.sources.scratch import checkpoint_with_metrics, stage_with_metrics

# On every pass, each task incurs startup overhead and returns a model-sized partial sum. Small tables
# therefore use few tasks, and large ones are capped at MOST_TASKS or two per core, whichever is greater.
ENTRIES_WORTH_A_TASK = 200_000
MOST_TASKS = 2000


def filter_valid_vectors(rows: DataFrame, column: str, width: int) -> DataFrame:
    """Keep rows whose ``column`` has exactly ``width`` finite values, and convert it to a dense ``vector`` column."""
    valid_rows = rows.filter((F.size(column) == width) & is_finite(col(column)))
    return valid_rows.withColumnRenamed(column, "vector").withColumn(
        "vector", col("vector").cast("array<double>")
    )


def sample_vectors(
    rows: DataFrame, key: str, width: int, count: int, size: int, seed: int
) -> Rows:
    """Sample ``size`` vectors from ``count`` rows. Deterministic for a given seed, regardless of partitioning."""
    sampled_rows = sample_rows(
        rows.select(key, "vector"), count, size, uniform_hash(key, seed), key
    )
    return rows_from_arrow(sampled_rows.toArrow()["vector"], width)


@dataclass(frozen=True)
class VectorTable:
    """A table of ``count`` rows, each with a unique ``key`` and a dense or sparse ``vector`` of dimension ``width``."""

    rows: DataFrame
    key: str
    width: int
    count: int
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, key: str, width: int) -> VectorTable:
        """Checkpoint ``rows`` and choose a task count based on the data size."""
        is_sparse = isinstance(rows.schema["vector"].dataType, StructType)
        entries_per_row = F.size("vector.values" if is_sparse else "vector") + 1
        checkpointed, metrics = checkpoint_with_metrics(
            rows, count=F.count("*"), entries=F.sum(entries_per_row)
        )
        target_tasks = math.ceil((metrics["entries"] or 0) / ENTRIES_WORTH_A_TASK)
        max_tasks = max(
            MOST_TASKS, 2 * rows.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            checkpointed,
            key,
            width,
            metrics["count"],
            max(min(checkpointed.rdd.getNumPartitions(), target_tasks, max_tasks), 1),
        )

    def drawn(self, size: int, seed: int) -> VectorTable:
        """Sample up to ``size`` rows into a single-task table, in an order determined by their keys."""
        sampled_rows = sample_rows(
            self.rows, self.count, size, uniform_hash(self.key, seed), self.key
        )
        return replace(
            self,
            rows=sampled_rows.select(self.key, "vector"),
            count=min(size, self.count),
            tasks=1,
        )

    def divided(self, partition_expr: Column, n_partitions: int) -> list[VectorTable]:
        """Split into one table per ``partition_expr`` value (0, 1, ...), staged so reads use partition pruning."""
        count_exprs = {
            f"part_{index}": F.count(when(partition_expr == index, 1))
            for index in range(n_partitions)
        }
        partitioned, metrics = stage_with_metrics(
            self.rows.withColumn("part", partition_expr), "part", **count_exprs
        )
        return [
            replace(
                self,
                rows=partitioned.filter(col("part") == index).drop("part"),
                count=count,
            )
            for index, count in enumerate(metrics.values())
        ]

    def total(
        self,
        partial_sums_fn: Callable[[Iterator[Rows], Any], Iterable[np.ndarray]],
        shape: tuple[int, ...],
        model: Any = None,
    ) -> np.ndarray:
        """Apply ``partial_sums_fn(matrices, model)`` to each task's vector batches and sum the results in one pass."""
        width = self.width

        def process_batches(
            batches: Iterator[pa.RecordBatch], model: Any
        ) -> Iterable[np.ndarray]:
            return partial_sums_fn(
                (rows_from_arrow(batch["vector"], width) for batch in batches), model
            )

        return sum_over_tasks(
            self.rows.select("vector").coalesce(self.tasks),
            process_batches,
            shape,
            model,
            self.tasks,
        )
