"""Extract the main text of web pages using a decision tree over shallow features of their text blocks.

A block is classified by its own and its two neighbours' word counts and link densities
(Kohlschütter, Fankhauser and Nejdl, 2010), and by its markup features. Only block parsing
runs in Python; the features and the tree are column expressions, and no page is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tastemill.errors import EmptyInputError
from tastemill.llm import html_blocks


@dataclass(frozen=True)
class DecisionNode:
    """A decision tree split. Leaves are booleans indicating whether a block is main text."""

    feature: str
    threshold: float
    at_most: DecisionNode | bool
    above: DecisionNode | bool


@dataclass(frozen=True)
class BlockClassifier:
    tree: DecisionNode | bool

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_depth: int = 7,
        min_samples_leaf: int = 4,
        max_samples: int = 100_000,
    ) -> BlockClassifier:
        """Train on pages with ``html`` and main ``text``. A block is labelled positive if it equals a line of ``text``.

        At most ``max_samples`` blocks are used, sampled by hash. A leaf holds at least ``min_samples_leaf`` blocks.
        """
        lines = F.split(coalesce("text", lit("")), "\n")
        parsed = pages.select("text", _parse_blocks(col("html")).alias("blocks"))
        exploded = parsed.select(
            lines.alias("lines"),
            explode(_with_neighbour_features(col("blocks"))).alias("block"),
        )
        labelled = exploded.select(
            "block.*", array_contains("lines", col("block.text")).alias("is_main")
        )
        sample = (
            labelled.orderBy(xxhash64(*labelled.columns))
            .limit(max_samples)
            .drop("text")
            .toArrow()
        )
        if not len(sample):
            raise EmptyInputError("the labelled pages have no text blocks")
        features = {name: sample[name].to_numpy() for name in sample.column_names}
        labels = features.pop("is_main")
        return cls(_fit_tree(features, labels, max_depth, min_samples_leaf))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url``, the main ``text`` (one block per line) and ``n_chars`` for each input row.

        Duplicate rows are kept. A null page, or one without main text, yields an empty string. Malformed HTML is
        parsed on a best-effort basis. Other columns are ignored, and empty input produces no rows.
        """
        parsed = pages.select(
            "page_id", "url", _parse_blocks(col("html")).alias("blocks")
        )
        main_blocks = F.filter(
            _with_neighbour_features(col("blocks")),
            lambda block: _predict_block(self.tree, block),
        )
        extracted = parsed.select(
            "page_id", "url", array_join(main_blocks["text"], "\n").alias("text")
        )
        return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _parse_blocks(html: Column) -> Column:
    schema = DataType.fromDDL(html_blocks.SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (html_blocks.blocks(page.as_py()) for page in pages),
            arrow_type,
            size=len(pages),
        )

    return arrow_udf(parse_pages, schema)(html)


def _with_neighbour_features(blocks: Column) -> Column:
    """Add the previous and next blocks' features to each block, defaulting to 0 at the page boundaries."""

    def with_neighbours(block: Column, index: Column) -> Column:
        for prefix, offset in (("previous", -1), ("next", 1)):
            for feature in ("words", "link_density"):
                block = block.withField(
                    f"{prefix}_{feature}",
                    coalesce(get(blocks, index + offset)[feature], lit(0)),
                )
        return block

    return transform(blocks, with_neighbours)


def _predict_block(tree: DecisionNode | bool, block: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = block[tree.feature] <= tree.threshold
    return when(is_left, _predict_block(tree.at_most, block)).otherwise(
        _predict_block(tree.above, block)
    )


def _fit_tree(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
) -> DecisionNode | bool:
    """Fit a decision tree by recursively choosing the split with the lowest Gini impurity."""
    majority = bool(2 * labels.sum() >= len(labels))
    splits = [
        (*split, name)
        for name, values in features.items()
        if (split := _best_split(values, labels, min_samples_leaf))
    ]
    if not max_depth or not splits or (labels == majority).all():
        return majority
    _, threshold, name = min(splits, key=lambda split: split[0])
    left, right = (
        _fit_tree(
            {key: values[mask] for key, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_samples_leaf,
        )
        for mask in (features[name] <= threshold, features[name] > threshold)
    )
    return left if left == right else DecisionNode(name, threshold, left, right)


def _best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return the impurity and threshold of the best split with at least ``min_samples_leaf`` per side, or ``None``."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_samples_leaf)
        & (len(values) - left_sizes >= min_samples_leaf)
    ]
    if not len(left_sizes):
        return None
    child_counts = (cum_positives[left_sizes - 1], left_sizes), (
        cum_positives[-1] - cum_positives[left_sizes - 1],
        len(values) - left_sizes,
    )
    impurity = sum(
        positives * (size - positives) / size for positives, size in child_counts
    )
    split_index = left_sizes[impurity.argmin()]
    return (
        float(impurity.min()),
        float(values[split_index - 1] + values[split_index]) / 2,
    )
