"""A sharded hierarchical Pitman-Yor bigram model, trained and scored via shuffles. No task holds the full model.

Restaurants, tables, customers and seatings refer to the Chinese restaurant process.

A Gibbs sweep has two steps. First, every shard resamples the seating of its bigrams, conditioned on the same
totals. Then the counts are aggregated: each word's home shard sums the tables in that word's restaurant and the
tables that serve it, resamples its seating in the parent restaurant, and responds to the requesting shards.
A singleton bigram always has one table, so only repeated bigrams are resampled. They report their table
deficit: the customer count minus the table count.

To score a corpus, its tokens are routed to the shards of their bigrams. A token's probability is the probability
that its context opens a new table, times a factor available on the bigram's shard. Since every token is the
context of exactly one other, each contributes its own restaurant's new-table probability, so one shuffle suffices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tastemill.llm.batches import distinct
from tastemill.llm.corpus import deduplicate_by_id
from tastemill.llm.packets import (
    Columns,
    Packet,
    group_indices_by_address,
    pack,
    map_packet_groups,
    map_packet_partitions,
    iter_packet_rows,
    sum_by_key,
    unpack,
)
from tastemill.llm.pair_counts import (
    SHARD,
    TOKENS,
    ShardLayout,
    BigramCounts,
    to_context_hash,
    plan_shard_layout,
    route_tokens_to_shards,
    count_bigrams_by_shard,
    estimate_shard_count,
)
from tastemill.llm.restaurants import (
    DishCounts,
    ParentRestaurant,
    PitmanYorPrior,
    initial_table_counts,
)
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import (
    dropping_shuffles,
    release,
    stage,
    stage_with_metrics,
)

# Row kinds: a shard's repeated bigrams with their seatings; its word counts; reports and responses for
# words and for contexts; and a home shard's vocabulary.
_REPEATS = "repeats"
_COUNTS = "counts"
_WORDS = "words"
_CONTEXTS = "contexts"
_VOCABULARY = "vocabulary"
# Per-shard log probabilities are summed in fixed point, so the result does not depend on arrival order.
_FIXED_POINT_UNIT = -(2.0**-34)
_SHARDS_PER_LIGHT_TASK = 8

_MessagesByKind = dict[str, list[dict]]


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings. Each level's predictions are averaged over ``samples`` sweeps after ``burn_in``."""

    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "at least one sample is needed, and the burn-in must not be negative"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the staged ``rows`` of all shards, and each sample's parent restaurant totals in ``parents``."""

    prior: PitmanYorPrior
    layout: ShardLayout
    rows: DataFrame
    parents: list[ParentRestaurant]
    n_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        prior: PitmanYorPrior = PitmanYorPrior(),
        sampling: SamplingConfig = SamplingConfig(),
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, including duplicates. Empty input produces an empty model."""
        with dropping_shuffles(docs.sparkSession):
            layout = plan_shard_layout(docs.select("text"))
            bigram_counts = count_bigrams_by_shard(docs.select("text"), layout)
            sweep = _GibbsSweep(prior, sampling, layout)
            repeats = stage(_map_rows(bigram_counts, sweep.begin))
            stats, parent, n_tokens = _aggregate_seating_counts(
                sweep,
                repeats.where(_is_kind(_REPEATS)),
                repeats.where(_is_kind(_COUNTS)),
            )
            parents = []
            for iteration in range(sampling.burn_in + sampling.samples):
                sweep, previous_dfs = replace(sweep, number=iteration, parent=parent), (
                    repeats,
                    stats,
                )
                repeats = stage(
                    _map_by_address(
                        repeats.union(stats.where(~_is_kind(_VOCABULARY))),
                        layout,
                        sweep.reseat,
                    )
                )
                stats, parent, _ = _aggregate_seating_counts(
                    sweep, repeats, stats.where("sums is not null")
                )
                parents.append(parent)
                release(*previous_dfs)
            requests = _map_rows(bigram_counts, sweep.ask).union(
                stats.where("sums is not null")
            )
            rows = stage(_map_by_address(requests, layout, sweep.look_up)).union(
                stats.where(_is_kind(_VOCABULARY))
            )
        return cls(
            prior,
            layout,
            rows.union(bigram_counts).union(repeats),
            parents[-sampling.samples :],
            n_tokens,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``add_one_score``, ``score`` and ``perplexity`` for each document.

        The scores are log10 probabilities under an add-one smoothed unigram model and under this model. All
        out-of-vocabulary words count as a single extra word. A null text has only its end token. Documents are
        deduplicated with :func:`deduplicate_by_id`. Empty input returns no rows.
        """
        document_sums = partial(
            _document_sums, self.prior, self.layout, self.parents, self.n_tokens
        )
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        n_tasks = estimate_shard_count(texts)

        def score_partition(rows: Iterator[dict]) -> Iterator[Columns]:
            for _, shard_rows in groupby(rows, itemgetter("address")):
                yield from document_sums(shard_rows)

        columns = ["doc_id", "n_tokens", "n_unknown", "add_one_score", "score"]
        routed = self._beside_shards(
            route_tokens_to_shards(texts, self.layout), n_tasks
        )
        score = col("score") * _FIXED_POINT_UNIT + 0.0
        return sum_by_key(
            routed, score_partition, columns, _light_task_count(texts, n_tasks)
        ).select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_unknown")).alias("n_known"),
            (col("add_one_score") * _FIXED_POINT_UNIT + 0.0).alias("add_one_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _beside_shards(self, tokens: DataFrame, n_tasks: int) -> DataFrame:
        """Co-partition each shard's rows with its tokens, tokens last. Salt and replicate shards with a hot bigram."""
        task_share = F.round(col("sums")[0] * (n_tasks / max(self.n_tokens, 1))).cast(
            "int"
        )
        hot_shards = JoinSide.of(
            self.rows.where(_is_kind(SHARD))
            .select("address", task_share.alias("lanes"))
            .where("lanes > 1")
        )
        n_salts = coalesce("lanes", lit(1))
        salts = explode(sequence(lit(0), n_salts - 1))
        replicated = hot_shards.onto(self.rows, "address", "left").withColumn(
            "lane", salts
        )
        salted = hot_shards.onto(tokens, "address", "left").withColumn(
            "lane", spark_partition_id() % n_salts
        )
        partition_id = pmod(
            floor(col("address") * (n_tasks / self.layout.n_shards)) + col("lane"),
            n_tasks,
        ).cast("int")
        partitioned = replicated.unionByName(salted).repartitionById(
            n_tasks, partition_id
        )
        return partitioned.sortWithinPartitions("address", col("kind") == TOKENS)


class _Vocabulary(NamedTuple):
    """A subset of the vocabulary: ``words``, their ``counts``, and three arrays for each of the ``samples``.

    The arrays hold the table count of each word's own restaurant, and its customer and table counts in the parent.
    """

    words: np.ndarray
    counts: np.ndarray
    samples: np.ndarray

    def packed(self, indices: slice | list[int] = slice(None)) -> Packet:
        return pack(*np.vstack([self.words, self.counts, *self.samples])[:, indices])

    @classmethod
    def unpacked(cls, packets: Iterable[Packet], n_samples: int = 0) -> _Vocabulary:
        matrix = np.hstack(
            [unpack(packet) for packet in packets]
            or [np.zeros((2 + 3 * n_samples, 0), np.int64)]
        )
        matrix = matrix[:, np.argsort(matrix[0], kind="stable")]
        return cls(
            matrix[0],
            matrix[1],
            matrix[2:].reshape(len(matrix) // 3, 3, matrix.shape[1]),
        )


@dataclass(frozen=True)
class _GibbsSweep:
    """The executor-side steps of one Gibbs sweep. Sampling is seeded, so task retries are deterministic."""

    prior: PitmanYorPrior
    sampling: SamplingConfig
    layout: ShardLayout
    number: int = 0
    parent: ParentRestaurant | None = None

    def begin(self, shard: dict) -> Iterator[dict]:
        """Yield a shard's repeated bigrams, then its word counts addressed to their home shards."""
        bigrams, _ = BigramCounts.unpacked(shard["packet"])
        yield {
            "kind": _REPEATS,
            "address": shard["address"],
            "packet": bigrams.repeated().packed(),
        }
        yield from self._to_homes(
            _COUNTS,
            shard,
            bigrams.words,
            np.bincount(bigrams.places()[0], bigrams.counts),
        )

    def report(self, repeats: dict) -> Iterator[dict]:
        """Report the latest table deficits (customers minus tables) per word and context to the home shards."""
        bigrams, seatings = _unpack_seatings(repeats)
        (word_idx, context_idx), deficits = (
            bigrams.places(),
            bigrams.counts - seatings[-1],
        )
        yield from self._to_homes(
            _WORDS, repeats, bigrams.words, np.bincount(word_idx, deficits)
        )
        yield from self._to_homes(
            _CONTEXTS, repeats, bigrams.contexts, np.bincount(context_idx, deficits)
        )

    def answer(self, messages: _MessagesByKind) -> Iterator[dict]:
        """Merge reports into a home shard's state, then yield a response to each and the updated vocabulary."""
        if self.parent:
            words, counts, prev_samples = _Vocabulary.unpacked(
                row["packet"] for row in messages[_VOCABULARY]
            )
        else:
            words = distinct(
                np.concatenate([unpack(row["packet"])[0] for row in messages[_COUNTS]])
            )
            counts = _sum_reports_by_key(messages[_COUNTS], words)[1]
            prev_samples = []
        home_shard = (messages[_VOCABULARY] or messages[_COUNTS])[0]["address"]
        word_indices, word_deficits = _sum_reports_by_key(messages[_WORDS], words)
        context_indices, context_deficits = _sum_reports_by_key(
            messages[_CONTEXTS], to_context_hash(words)
        )
        customers = counts - word_deficits
        context_tables = np.maximum(counts - context_deficits, 1)

        tables = initial_table_counts(customers)
        if self.parent:
            dishes = DishCounts(customers, prev_samples[-1][2])
            tables = self.prior.parent_tables(
                dishes, self.parent, self._draw(_VOCABULARY, home_shard)
            )
        samples = np.array(
            [*prev_samples, [context_tables, customers, tables]][
                -self.sampling.samples :
            ]
        )
        for kind, requested, stats in (
            (_WORDS, word_indices, samples[-1, 1:]),
            (_CONTEXTS, context_indices, samples[-1, :1]),
        ):
            for row, indices in zip(messages[kind], requested):
                yield {
                    "kind": kind,
                    "address": row["origin"],
                    "origin": home_shard,
                    "packet": pack(*stats[:, indices]),
                }
        yield from self._vocabulary_rows(
            _Vocabulary(words, counts, samples), home_shard
        )

    def reseat(self, messages: _MessagesByKind) -> Iterator[dict]:
        """Sample and append a new seating for a shard's repeated bigrams, given the home shards' responses."""
        (repeats,) = messages[_REPEATS]
        bigrams, seatings = _unpack_seatings(repeats)
        word_idx, context_idx = bigrams.places()
        parent_counts = _reorder_responses(
            messages[_WORDS], self.layout.home(bigrams.words), 2
        )
        (total_tables,) = _reorder_responses(
            messages[_CONTEXTS], self.layout.home(bigrams.contexts), 1
        )
        dishes = DishCounts(bigrams.counts, seatings[-1])
        rng = self._draw(_REPEATS, repeats["address"])
        tables = self.prior.context_tables(
            dishes,
            total_tables[context_idx],
            DishCounts(*parent_counts[:, word_idx]),
            self.parent,
            rng,
        )
        packed_counts = repeats["packet"][: len(bigrams)]
        packed_seatings = repeats["packet"][len(bigrams) :] + pack(tables)
        yield repeats | {
            "packet": packed_counts + packed_seatings[-self.sampling.samples :]
        }

    def ask(self, shard: dict) -> Iterator[dict]:
        """Request table counts for the contexts of all of a shard's bigrams. Runs after the last sweep."""
        return self._to_homes(
            _CONTEXTS, shard, BigramCounts.unpacked(shard["packet"])[0].contexts
        )

    def look_up(self, messages: _MessagesByKind) -> Iterator[dict]:
        """Respond to each request from :meth:`ask` with the contexts' table counts, summed over the samples."""
        words, _, samples = _Vocabulary.unpacked(
            row["packet"] for row in messages[_VOCABULARY]
        )
        table_sums = samples[:, 0].sum(axis=0)
        for row, indices in zip(
            messages[_CONTEXTS],
            _sum_reports_by_key(messages[_CONTEXTS], to_context_hash(words))[0],
        ):
            yield row | {
                "address": row["origin"],
                "origin": row["address"],
                "packet": pack(table_sums[indices]),
            }

    def _to_homes(
        self, kind: str, sender: dict, keys: np.ndarray, *values: np.ndarray
    ) -> Iterator[dict]:
        for home_shard, indices in group_indices_by_address(
            self.layout.home(keys)
        ).items():
            packet = pack(*(column[indices] for column in (keys, *values)))
            yield {
                "kind": kind,
                "address": home_shard,
                "origin": sender["address"],
                "packet": packet,
            }

    def _vocabulary_rows(
        self, vocabulary: _Vocabulary, home_shard: int
    ) -> Iterator[dict]:
        """Yield a home shard's vocabulary and totals, and replicate each hot word's entry to its other shards."""
        totals = [
            *vocabulary.samples[-1, 1:].sum(axis=1),
            len(vocabulary.words),
            vocabulary.counts.sum(),
        ]
        yield {
            "kind": _VOCABULARY,
            "address": home_shard,
            "packet": vocabulary.packed(),
            "sums": totals,
        }
        shard_counts = self.layout.parts_of(vocabulary.words)
        for hot_idx in np.flatnonzero(shard_counts > 1):
            packet = vocabulary.packed([hot_idx])
            for offset in range(1, shard_counts[hot_idx]):
                yield {
                    "kind": _VOCABULARY,
                    "address": (home_shard + offset) % self.layout.n_shards,
                    "packet": packet,
                }

    def _draw(self, kind: str, address: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampling.seed, self.number, address, kind == _REPEATS]
        )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _map_rows(rows: DataFrame, func: Callable[[dict], Iterable[dict]]) -> DataFrame:
    return map_packet_partitions(
        rows, lambda batches: map(func, iter_packet_rows(batches))
    )


def _map_by_address(
    rows: DataFrame,
    layout: ShardLayout,
    func: Callable[[_MessagesByKind], Iterable[dict]],
) -> DataFrame:
    """Apply ``func`` to the rows of each shard address, grouped by kind."""
    partitioned = rows.repartitionById(
        _light_task_count(rows, layout.n_shards), "address"
    )
    return map_packet_groups(
        partitioned, ["address"], lambda group: func(_group_by_kind(group))
    )


def _light_task_count(rows: DataFrame, n_shards: int) -> int:
    """Return the task count for a step whose per-shard work costs less than launching a task."""
    return max(
        n_shards // _SHARDS_PER_LIGHT_TASK,
        min(n_shards, rows.sparkSession.sparkContext.defaultParallelism),
    )


def _aggregate_seating_counts(
    sweep: _GibbsSweep, repeats: DataFrame, word_stats: DataFrame
) -> tuple[DataFrame, ParentRestaurant, int]:
    """Return the staged aggregates of the latest seating, the updated parent totals, and the token count."""
    responses = _map_by_address(
        _map_rows(repeats, sweep.report).union(word_stats), sweep.layout, sweep.answer
    )
    names = [*ParentRestaurant._fields, "n_tokens"]
    staged, totals = stage_with_metrics(
        responses, **{name: F.sum(col("sums")[i]) for i, name in enumerate(names)}
    )
    *parent_totals, n_tokens = (totals[name] or 0 for name in names)
    return staged, ParentRestaurant(*parent_totals), n_tokens


def _group_by_kind(rows: Iterable[dict]) -> _MessagesByKind:
    messages = defaultdict(list)
    for row in rows:
        messages[row["kind"]].append(row)
    return messages


def _unpack_seatings(repeats: dict) -> tuple[BigramCounts, list[np.ndarray]]:
    bigrams, seatings = BigramCounts.unpacked(repeats["packet"])
    return bigrams, seatings or [initial_table_counts(bigrams.counts)]


def _sum_reports_by_key(
    reports: list[dict], keys: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the indices in ``keys`` of each report's first column, and the per-key sum of the second column."""
    sorted_keys, first_indices = np.unique(keys, return_index=True)
    indices = []
    totals = np.zeros(len(keys), np.int64)
    for report in reports:
        report_keys, *values = unpack(report["packet"])
        indices.append(first_indices[np.searchsorted(sorted_keys, report_keys)])
        totals[indices[-1]] += sum(values)
    return indices, totals


def _reorder_responses(
    responses: list[dict], home_shards: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` columns of the home shards' responses in the requesting shard's key order."""
    indices = group_indices_by_address(home_shards)
    columns = np.empty((width, len(home_shards)), np.int64)
    for response in responses:
        columns[:, indices[response["origin"]]] = unpack(response["packet"])
    return columns


def _document_sums(
    prior: PitmanYorPrior,
    layout: ShardLayout,
    parents: list[ParentRestaurant],
    n_tokens: int,
    rows: Iterator[dict],
) -> Iterator[Columns]:
    """Yield per-document partial sums for one shard's tokens. Any model rows must precede the token rows."""
    messages = _group_by_kind([])
    for is_token_group, group in groupby(rows, lambda row: row["kind"] == TOKENS):
        if not is_token_group:
            messages = _group_by_kind(group)
            continue
        vocabulary = _Vocabulary.unpacked(
            (row["packet"] for row in messages[_VOCABULARY]), len(parents)
        )
        counts, parent_probs, new_table_probs = _word_probabilities(
            vocabulary, prior, parents
        )
        add_one = np.log10((counts + 1) / (n_tokens + parents[-1].n_words + 1))
        model_bigrams, join_odds = _pair_odds(messages, prior, layout)
        find_words = pd.Index(vocabulary.words).get_indexer
        find_bigrams = model_bigrams.finder()

        for row in group:
            bigrams, (doc_ids, doc_idx) = BigramCounts.unpacked(row["packet"])
            word_idx = find_words(bigrams.words)[bigrams.places()[0]]
            bigram_idx = find_bigrams(bigrams)
            score = np.log10(
                (parent_probs[word_idx] + join_odds[bigram_idx])
                * new_table_probs[word_idx]
            )
            per_bigram = (
                counts[word_idx] == 0,
                add_one[word_idx] / _FIXED_POINT_UNIT,
                score / _FIXED_POINT_UNIT,
            )
            sums = [
                np.bincount(doc_idx, np.repeat(values, bigrams.counts))
                for values in per_bigram
            ]
            yield doc_ids, np.bincount(doc_idx), *np.rint(sums).astype(np.int64)


def _word_probabilities(
    vocabulary: _Vocabulary, prior: PitmanYorPrior, parents: list[ParentRestaurant]
) -> tuple[np.ndarray, ...]:
    """Return each word's count, parent probability and new-table probability as a context, unknown word last."""
    counts = np.append(vocabulary.counts, 0)
    samples = np.pad(vocabulary.samples, ((0, 0), (0, 0), (0, 1)))
    parent_probs = [
        prior.in_parent(DishCounts(*sample[1:]), parent)
        for sample, parent in zip(samples, parents)
    ]
    new_table_probs = prior.opening(samples[:, 0]) / (prior.strength + counts)
    return counts, np.mean(parent_probs, axis=0), new_table_probs.mean(axis=0)


def _pair_odds(
    messages: _MessagesByKind, prior: PitmanYorPrior, layout: ShardLayout
) -> tuple[BigramCounts, np.ndarray]:
    """Return a shard's bigram counts and each bigram's odds of joining versus opening a table, unseen bigram last."""
    if not messages[SHARD]:
        return BigramCounts(*np.zeros((4, 0), np.int64)), np.zeros(1)
    (shard,), (repeats,) = messages[SHARD], messages[_REPEATS]
    (bigrams, _), (_, seatings) = BigramCounts.unpacked(
        shard["packet"]
    ), _unpack_seatings(repeats)
    tables = np.ones(len(bigrams.counts))
    tables[bigrams.counts > 1] = np.mean(seatings, axis=0)
    (table_sums,) = _reorder_responses(
        messages[_CONTEXTS], layout.home(bigrams.contexts), 1
    )
    new_table_weights = prior.opening(table_sums / len(seatings))[bigrams.places()[1]]
    return bigrams, np.append(
        prior.joining(DishCounts(bigrams.counts, tables)) / new_table_weights, 0
    )
