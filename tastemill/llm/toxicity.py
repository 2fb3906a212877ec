"""Score toxicity by matching clauses against a weighted pattern grammar.

Each match contributes its grammar weight times the weight of the lexicon entry it ends on. The log odds
that a text is toxic are the sum of these contributions, a bias and a text length term. A small English
lexicon is built in. Training on labelled documents adds insults in any language and fits all entry weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_union,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    length,
    lit,
    log,
    lower,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tastemill.errors import ModelTooLargeError
from tastemill.functions.evaluation import array_literal, let
from tastemill.functions.hashing import uniform_hash
from tastemill.llm import grammar
from tastemill.llm.batches import split_batches
from tastemill.llm.corpus import exclude_ids
from tastemill.llm.expressions import matches, text_or_empty
from tastemill.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from tastemill.operators.joins import JoinSide
from tastemill.operators.ordering import sample_rows
from tastemill.sources.scratch import release, stage

TOKEN = r"[\p{L}\p{M}\p{N}]+(?:'\p{L}+)?|[.!?;\n,:]"
# A lexicon entry ending in * matches all words with that prefix.
STEM_LETTERS = 5
# Every task holds the lexicon in memory, so learning more words and stems than this is an error.
MOST_INSULTS = 500_000

# English words and punctuation, keyed by grammar symbol.
SEED_LEXICON = {
    grammar.INSULT: "bastard cretin dumb fool idiot idiots imbecile jerk loser losers moron morons scum stupid".split(),
    grammar.THREAT: "beat choke destroy hang hurt kill murder punch shoot stab strangle".split(),
    grammar.TARGET: "her he's him she's them they're u y'all you you're your yourself yourselves".split(),
    grammar.NEGATOR: "ain't aren't didn't don't isn't never no nobody not wasn't weren't won't wouldn't".split(),
    grammar.REPORTER: "alleged called claimed claims quoted reported said says shouted told writes wrote".split(),
    grammar.PAUSE: [",", ":", "but"],
    grammar.STOP: [".", "!", "?", ";", "\n"],
}
# Without labels, one targeted insult, one threat or two untargeted insults classify a text as toxic.
SEED_WEIGHT = 2.5
SEED_BIAS = -3.5

_TOKENS_AT_ONCE = 1 << 20
_TYPICAL_TOKENS = 200
# A new insult must be this many times more likely in toxic documents, and pass a G-test at the 0.1% level.
_LEAST_LIFT = 5
_LEAST_G_SQUARED = 10.83
_PRIOR_VARIANCE = 9.0
_FITTING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon ``entries``, their grammar ``symbols``, and ``weights`` for the entries, text length and bias."""

    entries: list[str]
    symbols: list[int]
    weights: np.ndarray

    @classmethod
    def seeded(cls, extra_insults: tuple[str, ...] = ()) -> ToxicityModel:
        """Create a model from the built-in lexicon, adding ``extra_insults`` with zero initial weight."""
        seed_symbols = {
            word: symbol for symbol, words in SEED_LEXICON.items() for word in words
        }
        new_entries = [entry for entry in extra_insults if entry not in seed_symbols]
        weights = np.array(
            [SEED_WEIGHT] * len(seed_symbols)
            + [0.0] * len(new_entries)
            + [0.0, SEED_BIAS]
        )
        return cls(
            [*seed_symbols, *new_entries],
            [*seed_symbols.values(), *[grammar.INSULT] * len(new_entries)],
            weights,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_label: int = 20_000,
        similarity_config: SimilarityConfig = SimilarityConfig(words=3),
    ) -> ToxicityModel:
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Samples at most ``examples_per_label`` ids per label and reads their full texts. Exact and near
        duplicates with the same label count as one example. Every word and stem that discriminates between
        the labels is added to the lexicon; exceeding ``MOST_INSULTS`` raises :class:`ModelTooLargeError`.
        Falls back to the :meth:`seeded` model if either label has no examples.
        """
        sample = _sample_labelled_texts(docs, labels, examples_per_label)
        groups = _group_near_duplicates(sample, similarity_config)
        group_counts = dict(
            groups.groupBy("toxic").agg(count_distinct("group")).collect()
        )
        model = cls.seeded()
        if len(group_counts) == 2:
            examples = sample.join(broadcast(groups), ["digest", "toxic"])
            model = cls.seeded(
                _select_lexicon_entries(
                    examples, n_toxic=group_counts[1], n_clean=group_counts[0]
                )
            )
            features = (
                model._matched(examples)
                .toArrow()
                .sort_by([("digest", "ascending"), ("toxic", "ascending")])
            )
            model = replace(
                model, weights=_fit_logistic_regression(features, model.weights)
            )
        release(sample, groups)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and the ``matched`` entries for each row.

        Duplicates are kept. A null or empty text has no matches and gets the bias score. Empty input returns no rows.
        """
        *entry_weights, length_weight, bias = self.weights.tolist()
        weights = array_literal(entry_weights, "array<double>")
        names = array_literal(self.entries, "array<string>")
        terms = zip_with(
            "entries", "strengths", lambda entry, strength: weights[entry] * strength
        )
        log_odds = aggregate(
            terms, bias + length_weight * col("length"), lambda acc, term: acc + term
        )
        scored = self._matched(docs.select("doc_id", "text")).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )
        matched = transform(
            F.filter("entries", lambda entry: weights[entry] > 0),
            lambda entry: names[entry],
        )
        predicted = (col("score") >= 0.5).cast("int")
        return scored.select(
            "doc_id", "score", predicted.alias("predicted"), matched.alias("matched")
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Drop rows of ``docs`` whose id is null or belongs to a toxic text, preserving all columns."""
        docs_with_id = docs.filter(col("doc_id").isNotNull())
        return exclude_ids(
            docs_with_id, self.score(docs_with_id).filter("predicted = 1")
        )

    def _matched(self, rows: DataFrame) -> DataFrame:
        """Replace the text with features: ``length``, the ``entries`` that matches end on, and their ``strengths``."""
        automaton = grammar.build_abuse_automaton()
        entries = self.entries
        symbols = np.array([*self.symbols, grammar.OTHER], np.int8)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "tokens", _TOKENS_AT_ONCE):
                passthrough_columns = {
                    name: batch[name] for name in batch.schema.names if name != "tokens"
                }
                yield pa.record_batch(
                    passthrough_columns
                    | _sum_match_weights(
                        batch["tokens"], pa.array(entries), symbols, automaton
                    )
                )

        tokenised = rows.withColumn("tokens", _tokenise()).drop("text")
        feature_schema = "length double, entries array<int>, strengths array<double>"
        return tokenised.mapInArrow(
            extract_features, f"{rows.drop('text').schema.toDDL()}, {feature_schema}"
        )


def _tokenise() -> Column:
    """Split ``text`` into lowercase words and punctuation, appending a newline to end the last clause."""
    return matches(
        concat(F.replace(lower(text_or_empty()), lit("’"), lit("'")), lit("\n")), TOKEN
    )


def _sum_match_weights(
    tokens: pa.ListArray,
    entries: pa.Array,
    symbols: np.ndarray,
    automaton: grammar.WeightedAutomaton,
) -> dict:
    """Run the automaton over a batch of tokenised texts and sum the match weights per text and entry."""
    encoded = tokens.flatten().dictionary_encode()
    lengths = pc.list_value_length(tokens).to_numpy()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(encoded.dictionary, 0, STEM_LETTERS), "*", ""
    )
    word_entry_ids, stem_entry_ids = (
        pc.index_in(forms, entries).fill_null(-1).to_numpy()
        for forms in (encoded.dictionary, stems)
    )
    token_ids = encoded.indices.to_numpy()
    match_ends, weights = automaton.matches(
        symbols[np.where(word_entry_ids >= 0, word_entry_ids, stem_entry_ids)][
            token_ids
        ]
    )

    entry_ids = np.concatenate(
        [word_entry_ids[token_ids[match_ends]], stem_entry_ids[token_ids[match_ends]]]
    )
    text_indices = np.tile(
        np.searchsorted(np.cumsum(lengths), match_ends, side="right"), 2
    )
    pair_keys, pair_indices = np.unique(
        (text_indices * len(entries) + entry_ids)[entry_ids >= 0], return_inverse=True
    )
    strengths = np.bincount(pair_indices, np.tile(weights, 2)[entry_ids >= 0]).astype(
        float
    )
    offsets = np.searchsorted(
        pair_keys, np.arange(len(tokens) + 1) * len(entries)
    ).astype(np.int32)
    return {
        "length": np.log1p(lengths / _TYPICAL_TOKENS),
        "entries": pa.ListArray.from_arrays(
            offsets, (pair_keys % len(entries)).astype(np.int32)
        ),
        "strengths": pa.ListArray.from_arrays(offsets, strengths),
    }


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Stage a deduplicated sample with the columns ``text``, ``digest`` and ``toxic``."""
    toxic = col("toxic")
    valid_labels = labels.select("doc_id", toxic.cast("int")).filter(toxic.isin(0, 1))
    counts = dict(valid_labels.groupBy(toxic).count().collect())
    clean_ids, toxic_ids = (
        sample_rows(
            valid_labels.filter(toxic == label),
            counts.get(label, 0),
            max_per_label,
            uniform_hash("doc_id", 0),
            "doc_id",
        )
        for label in (0, 1)
    )
    sampled_ids = JoinSide.of(clean_ids.union(toxic_ids))
    texts = (
        sampled_ids.onto(docs.select("doc_id", "text"), "doc_id")
        .select(toxic, "text")
        .distinct()
    )
    sample = stage(texts.withColumn("digest", xxhash64("text")))
    release(sampled_ids.rows)
    return sample


def _group_near_duplicates(
    sample: DataFrame, similarity_config: SimilarityConfig
) -> DataFrame:
    """Stage the near-duplicate ``group`` and its count of same-label ``members`` per ``digest`` and ``toxic``."""
    clusters = find_duplicate_clusters(
        sample.select(col("digest").alias("doc_id"), "text"), similarity_config
    )
    grouped = clusters.select("doc_id", "component_id").toDF("digest", "group")
    labelled = grouped.join(broadcast(sample.select("digest", "toxic")), "digest")
    sizes = labelled.groupBy("group", "toxic").agg(count("*").alias("members"))
    return stage(labelled.join(broadcast(sizes), ["group", "toxic"]))


def _select_lexicon_entries(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> tuple[str, ...]:
    """Return all words and stems much more frequent in toxic groups than in clean ones, most significant first."""

    def with_stems(words: Column) -> Column:
        long_words = F.filter(words, lambda word: length(word) >= STEM_LETTERS)
        return array_union(
            words,
            transform(
                long_words, lambda w: concat(w.substr(1, STEM_LETTERS), lit("*"))
            ),
        )

    exploded = examples.withColumn(
        "entry", explode(let(array_distinct(_tokenise()), with_stems))
    ).drop("text", "digest")
    deduplicated = exploded.filter("members = 1").union(
        exploded.filter("members > 1").distinct()
    )
    counts = deduplicated.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    contingency_cells = [(toxic, n_toxic * pooled_rate), (clean, n_clean * pooled_rate)]
    contingency_cells += [
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    g_squared = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    has_min_lift = toxic / n_toxic >= _LEAST_LIFT * (clean + 0.5) / n_clean
    significant_entries = counts.filter(
        has_min_lift & (g_squared >= _LEAST_G_SQUARED)
    ).orderBy(g_squared.desc(), "entry")
    entry_rows = significant_entries.select("entry").take(MOST_INSULTS + 1)
    if len(entry_rows) > MOST_INSULTS:
        raise ModelTooLargeError(
            f"more than {MOST_INSULTS} words and stems mark toxic texts, too many for a lexicon"
        )
    return tuple(row["entry"] for row in entry_rows)


def _fit_logistic_regression(features: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior using accelerated projected gradient descent.

    Classes are weighted equally, and near duplicates share the weight of one example. Entry weights are
    constrained to be non-negative and the length weight non-positive, so matches never lower a score and length
    alone never raises it. An entry that only co-occurs with stronger ones is explained away and stays near its prior.
    """
    labels = features["toxic"].to_numpy()
    text_indices = np.arange(len(features))
    rows = np.concatenate(
        [
            pc.list_parent_indices(features["entries"]).to_numpy(),
            text_indices,
            text_indices,
        ]
    )
    length_and_bias = np.repeat([len(prior) - 2, len(prior) - 1], len(text_indices))
    columns = np.concatenate([pc.list_flatten(features["entries"]), length_and_bias])
    values = np.concatenate(
        [
            pc.list_flatten(features["strengths"]),
            features["length"],
            np.ones(len(text_indices)),
        ]
    )
    member_weights = 1 / features["members"].to_numpy()
    class_sizes = np.bincount(labels, member_weights)
    sample_weights = member_weights * (class_sizes.min() / class_sizes)[labels]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, values * weights[columns])
        deviation = weights - prior
        errors = sample_weights * ((1 + np.tanh(log_odds / 2)) / 2 - labels)
        loss = sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + deviation @ deviation / (2 * _PRIOR_VARIANCE)
        return (
            loss,
            np.bincount(columns, values * errors[rows]) + deviation / _PRIOR_VARIANCE,
        )

    lower_bounds = np.append(np.zeros(len(prior) - 2), [-np.inf, -np.inf])
    upper_bounds = np.append(np.full(len(prior) - 2, np.inf), [0, np.inf])
    scale = np.sqrt(np.bincount(columns, sample_weights[rows]) + 1)
    weights, lookahead, curvature = prior, prior, 1.0
    for step in range(_FITTING_STEPS):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            update = (
                np.clip(
                    lookahead - gradient / (curvature * scale),
                    lower_bounds,
                    upper_bounds,
                )
                - lookahead
            )
            if (
                loss_and_gradient(lookahead + update)[0]
                <= loss + update @ (gradient + curvature * scale * update / 2) + 1e-9
            ):
                break
            curvature *= 2
        new_weights = lookahead + update
        weights, lookahead, curvature = (
            new_weights,
            new_weights + step / (step + 3) * (new_weights - weights),
            curvature * 0.9,
        )
    return weights
