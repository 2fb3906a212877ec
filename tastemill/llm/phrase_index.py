"""Phrase search over a positional inverted index.

Postings are written to shared storage by the tasks that read the texts and are never shuffled in
full. A search reads the posting lists of each phrase's two rarest terms, subtracts each term's
offset in the phrase from its positions, and intersects the lists. Posting lists for the more common
terms are then read only for the remaining candidate documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from tastemill.functions.evaluation import once
from tastemill.llm.corpus import deduplicate_by_id
from tastemill.llm.expressions import ascii_lower, matches, text_or_empty
from tastemill.operators.joins import JoinSide
from tastemill.sources.scratch import release, stage

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Postings are joined within buckets of 2 ** 5 positions, so a text that repeats one word takes linear time.
_POSITION_BUCKET_BITS = 5


def extract_terms(text: Column) -> Column:
    """Tokenise text into runs of letters, digits and non-ASCII characters, lowercasing only ASCII letters."""
    return matches(ascii_lower(text), TERM)


@dataclass(frozen=True)
class PhraseIndex:
    """An index whose ``postings`` hold each word's ``term``, ``doc_id`` and ``position``, and its document's ``n_words``.

    A document without words has a single posting with a null term. The index can be reused across searches.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> PhraseIndex:
        """Index every word of every document. Duplicate ids are resolved by :func:`deduplicate_by_id`."""
        tokenised = deduplicate_by_id(docs.select("doc_id", "text")).select(
            "doc_id", once(extract_terms(text_or_empty()))
        )
        with_lengths = tokenised.toDF("doc_id", "terms").withColumn(
            "n_words", size("terms")
        )
        return cls(
            stage(
                with_lengths.select(
                    "doc_id",
                    "n_words",
                    posexplode_outer("terms").alias("position", "term"),
                )
            )
        )

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        return self.postings.filter(coalesce("position", lit(0)) == 0).select(
            "doc_id", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find occurrences of ``phrases``, each of which has a unique ``phrase_id`` and a ``terms`` array.

        A phrase matches if every term is within ``slop`` positions of its expected position relative to the
        rarest term. Returns ``phrase_id``, ``doc_id``, ``start``, ``length`` and ``displacement``, the
        largest such distance (0 for an exact match). The result is staged.
        """
        phrase_terms = self._by_rarity(phrases)
        candidates = stage(self._seeds(phrase_terms, slop))

        query_terms = phrase_terms.part(lambda df: df.select("term").distinct())
        candidate_docs = JoinSide.of(candidates.select("doc_id").distinct())
        candidate_postings = candidate_docs.onto(
            self.postings.drop("n_words"), "doc_id", "semi"
        )
        expected = phrase_terms.onto(candidates, "phrase_id", skewed=True).withColumn(
            "place", col("start") + col("offset")
        )
        term_matches = _proximity_join(
            expected,
            query_terms.onto(candidate_postings, "term", "semi", skewed=True),
            ["doc_id", "term"],
            slop,
        )

        match_keys = ["phrase_id", "doc_id", "start", "length"]
        min_distances = term_matches.groupBy(*match_keys, "offset").agg(
            F.min("distance").alias("distance")
        )
        match_stats = min_distances.groupBy(*match_keys).agg(
            count("*").alias("found"), F.max("distance").alias("displacement")
        )
        phrase_matches = stage(
            match_stats.filter(col("found") == col("length")).drop("found")
        )
        release(phrase_terms.rows, candidates, candidate_docs.rows)
        return phrase_matches

    def _by_rarity(self, phrases: DataFrame) -> JoinSide:
        """Rank each phrase's terms by ``rarity`` (0 is the rarest), one row per term. Drop phrases with unindexed terms."""
        exploded_terms = posexplode("terms").alias("offset", "term")
        phrase_terms = phrases.select(
            "phrase_id", size("terms").alias("length"), exploded_terms
        )
        query_terms = JoinSide.of(phrase_terms.select("term").distinct())
        query_postings = query_terms.onto(
            self.postings.select("term"), "term", "semi", skewed=True
        )
        frequencies = JoinSide.of(query_postings.groupBy("term").count())
        sorted_terms = sort_array(
            collect_list(struct("count", "offset", "term"))
        ).alias("slots")
        by_phrase = (
            frequencies.onto(phrase_terms, "term", skewed=True)
            .groupBy("phrase_id", "length")
            .agg(sorted_terms)
        )
        fully_indexed = by_phrase.filter(size("slots") == col("length"))
        ranked = fully_indexed.select(
            "phrase_id", "length", posexplode("slots").alias("rarity", "slot")
        )
        staged = JoinSide.of(
            ranked.select("phrase_id", "length", "rarity", "slot.offset", "slot.term")
        )
        release(query_terms.rows, frequencies.rows)
        return staged

    def _seeds(self, phrase_terms: JoinSide, slop: int) -> DataFrame:
        """Find candidate ``start`` positions by intersecting the offset-adjusted postings of each phrase's two rarest terms."""

        def get_start_positions(rarity: int, output_col: str) -> DataFrame:
            is_selected = col("rarity") == least(lit(rarity), col("length") - 1)
            selected_terms = phrase_terms.part(
                lambda df: df.filter(is_selected).select("term", "phrase_id", "offset")
            )
            postings = selected_terms.onto(self.postings, "term", skewed=True)
            return postings.select(
                "phrase_id",
                "doc_id",
                (col("position") - col("offset")).alias(output_col),
            )

        candidates = _proximity_join(
            get_start_positions(0, "place"),
            get_start_positions(1, "position"),
            ["phrase_id", "doc_id"],
            slop,
        )
        return candidates.select(
            "phrase_id", "doc_id", col("place").alias("start")
        ).distinct()


def _proximity_join(
    expected: DataFrame, postings: DataFrame, join_keys: list[str], slop: int
) -> DataFrame:
    """Join on ``join_keys``, keeping pairs where the ``distance`` between ``place`` and ``position`` is at most ``slop``."""
    expected_pos = col("place")
    actual_pos = col("position")
    buckets = sequence(
        shiftright(expected_pos - slop, _POSITION_BUCKET_BITS),
        shiftright(expected_pos + slop, _POSITION_BUCKET_BITS),
    )
    bucketed_postings = postings.withColumn(
        "stretch", shiftright(actual_pos, _POSITION_BUCKET_BITS)
    )
    pairs = expected.withColumn("stretch", explode(buckets)).join(
        bucketed_postings.hint("merge"), [*join_keys, "stretch"]
    )
    return pairs.withColumn("distance", F.abs(expected_pos - actual_pos)).filter(
        col("distance") <= slop
    )
