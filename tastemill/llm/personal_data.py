"""Information-theoretic sanitisation of personally identifiable information (PII).

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers. Masking
them is not enough when another term, such as a surname, occurs almost exclusively alongside one of them.
An entity ``e`` has information content ``-log p(e)``, of which a term ``t`` discloses the pointwise mutual
information ``log p(e | t) - log p(e)``. Both are estimated from the corpus. A term that discloses too
large a fraction is generalised, or removed if its generalisation is also revealing.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    map_from_arrays,
    map_from_entries,
    mode,
    monotonically_increasing_id,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tastemill.functions.evaluation import let, once
from tastemill.llm.corpus import row_struct, row_struct_with_text
from tastemill.llm.expressions import matches, total
from tastemill.llm.spans import (
    Rule,
    extract_substrings,
    find_spans,
    placeholder,
    replace_spans,
    stretch,
)
from tastemill.operators.joins import JoinSide
from tastemill.operators.partitioning import compact_partitions
from tastemill.sources.scratch import release, stage

TERM = r"[\p{L}\p{M}\p{N}]+"
REVEALING_TERM_KIND = "term"
REMOVED_PLACEHOLDER = "[removed]"

# A text is a near-duplicate if this fraction of its three-word shingles occurs in earlier texts with the same entity.
_NEAR_DUPLICATE_THRESHOLD = 0.8
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    luhn_sum = total(transform(reverse(matches(value, "[0-9]")), apply_luhn_weight))
    return when(length(_digits(value)).between(14, 19), luhn_sum % 10 == 0).otherwise(
        False
    )


# The lookbehinds and possessive quantifiers don't affect matches. They prevent quadratic time and stack overflows on long runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda ip: ip.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: length(_digits(phone)).between(10, 15),
    ),
)


def initial(term: Column) -> Column:
    """Generalise a term to its first character followed by an ellipsis. Requires no taxonomy."""
    return concat(substring(term, 1, 1), lit("…"))


def taxonomy_generaliser(taxonomy: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a generaliser from a small lookup table of lowercase terms. Unmapped terms can only be removed."""
    lookup = map_from_arrays(lit(list(taxonomy)), lit(list(taxonomy.values())))
    return lambda term: try_element_at(lookup, term)


@dataclass(frozen=True)
class PrivacyPolicy:
    """Settings for which entities to protect and how strictly.

    A term co-occurs with an entity if a document contains both, at any distance. It is revealing if they
    co-occur in at least ``least_contexts`` independent documents and it discloses at least the fraction ``disclosure``
    of the entity's information. Near-duplicates count once, as do documents with the same words within ``reach``
    characters of the entity. ``more_rules`` protect additional entities, such as names or diagnoses.
    """

    disclosure: float = 0.95
    reach: int = 60
    least_contexts: int = 3
    generalise: Callable[[Column], Column] = initial
    more_rules: Sequence[Rule] = ()


def detect_pii(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` of its entities and revealing terms, and its ``sanitised`` text.

    A revealing term is flagged in every document, even where its entity is absent. Each row is treated
    as a separate document with its own spans, even if its id is duplicated or null. A null text
    has no spans and stays null. Empty input returns no rows.
    """
    return _annotate_pii(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans", "sanitised"
    )


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Replace each text with its sanitised version from :func:`detect_pii`, preserving all rows and columns."""
    return (
        _annotate_pii(docs, policy)
        .select(row_struct_with_text(docs, col("sanitised")))
        .select("row.*")
    )


def _find_entity_spans(
    text: Column, policy: PrivacyPolicy, *extra_rules: tuple[Rule, Column]
) -> Column:
    """Find the spans of protected entities and of any ``extra_rules`` matches in a text."""
    custom_rules = [*((rule, lit(True)) for rule in policy.more_rules), *extra_rules]
    return let(
        text.rlike("[0-9@]"),
        lambda has_digit_or_at: find_spans(
            text, [(rule, has_digit_or_at) for rule in RULES] + custom_rules
        ),
    )


def _annotate_pii(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    keyed_docs = docs.select(xxhash64("doc_id", "text").alias("row_key"), row_struct())
    text, spans = col("row.text"), col("spans")
    replacements = _build_replacements(keyed_docs.select("row_key", text), policy)

    def get_replacement(span: Column) -> Column:
        term_replacement = map_from_entries("substitutes")[lower(span["value"])]
        return when(span["kind"] == REVEALING_TERM_KIND, term_replacement).otherwise(
            placeholder(span)
        )

    term_rule = Rule(
        REVEALING_TERM_KIND,
        TERM,
        lambda word: array_contains(col("substitutes.term"), lower(word)),
    )
    detected_spans = _find_entity_spans(
        text, policy, (term_rule, col("substitutes").isNotNull())
    )
    annotated = replacements.onto(keyed_docs, "row_key", "left").withColumn(
        "spans", once(detected_spans)
    )
    return annotated.select(
        "row",
        spans,
        once(replace_spans(text, spans, get_replacement)).alias("sanitised"),
    )


def _build_replacements(texts: DataFrame, policy: PrivacyPolicy) -> JoinSide:
    """Build an array of (``term``, ``substitute``) structs for each ``row_key`` that has revealing terms."""
    entity_docs = _docs_with_frequent_entities(texts, policy)
    contexts = _canonical_contexts(entity_docs)
    docs_with_contexts = contexts.onto(entity_docs.drop("entities"), "row_key")
    pairs = JoinSide.of(_co_occurrences(docs_with_contexts, policy))
    all_terms = texts.select(
        "row_key",
        explode(_with_generalisations(matches(col("text"), TERM), policy)).alias(
            "term"
        ),
    )
    # Document-level co-occurrence also pairs common words with entities, so if any postings are needed, most are.
    postings = stage(all_terms.filter(lit(pairs.count > 0)))
    scores = _disclosure_scores(
        pairs.rows,
        docs_with_contexts.select(inline("entities")),
        postings,
        texts.count(),
    )
    revealing = stage(scores.filter(col("share") >= policy.disclosure))

    revealing_lookup = revealing.select(
        "entity", col("term").alias("broader"), lit(True).alias("gives_away")
    )
    generalised = revealing.withColumn("broader", policy.generalise(col("term")))
    candidates = generalised.join(revealing_lookup, ["entity", "broader"], "left")
    safe_generalisation = when(count("gives_away") == 0, F.min("broader"))
    replacements = JoinSide.of(
        candidates.groupBy("term").agg(
            coalesce(safe_generalisation, lit(REMOVED_PLACEHOLDER)).alias("substitute")
        )
    )
    grouped = replacements.onto(postings, "term", skewed=True).groupBy("row_key")
    replacements_by_row = JoinSide.of(
        grouped.agg(collect_set(struct("term", "substitute")).alias("substitutes"))
    )
    release(
        entity_docs, contexts.rows, pairs.rows, postings, revealing, replacements.rows
    )
    return replacements_by_row


def _docs_with_frequent_entities(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Stage documents with entities frequent enough to be disclosed, keeping those ``entities`` and the non-entity ``words``."""
    mentions = stage(compact_partitions(_extract_mentions(texts, policy)))
    entity_counts = mentions.groupBy("entity").agg(*_support_counts("entity"))
    frequent_entities = JoinSide.of(
        entity_counts.filter(col("entity_contexts") >= policy.least_contexts)
    )
    row_entities = _entities_by_row(
        frequent_entities.onto(mentions, "entity", "semi", skewed=True)
    )
    annotated = row_entities.onto(texts, "row_key").withColumn(
        "spans", once(_find_entity_spans(col("text"), policy))
    )
    words = matches(replace_spans(col("text"), col("spans"), lambda _: lit(" ")), TERM)
    entity_docs = stage(annotated.select("row_key", "entities", words.alias("words")))
    release(mentions, frequent_entities.rows, row_entities.rows)
    return entity_docs


def _canonical_contexts(entity_docs: DataFrame) -> JoinSide:
    """Return ``entities`` per ``row_key``, assigning each near-duplicate the context that contributed the most shingles."""
    words, context = col("words"), col("context")
    shingles = transform(
        words, lambda word, i: xxhash64(word, get(words, i + 1), get(words, i + 2))
    )
    exploded = entity_docs.select(
        "row_key", "entities", explode_outer(array_distinct(shingles)).alias("shingle")
    )
    exploded = exploded.select("row_key", "shingle", inline("entities")).withColumn(
        "key", xxhash64("entity", "shingle")
    )
    context_bounds = exploded.groupBy("key").agg(
        F.min(context).alias("first"), F.max(context).alias("last")
    )
    shared_shingles = JoinSide.of(
        context_bounds.filter(col("first") < col("last")).drop("last")
    )
    earlier_context = when(col("first") < context, col("first"))
    source_context = when(
        count(earlier_context) >= _NEAR_DUPLICATE_THRESHOLD * count("*"),
        mode(earlier_context, deterministic=True),
    )
    grouped = shared_shingles.onto(exploded, "key", "left", skewed=True).groupBy(
        "row_key", "entity", context
    )
    canonical = _entities_by_row(
        grouped.agg(source_context.alias("source")).withColumn(
            "context", coalesce("source", context)
        )
    )
    release(shared_shingles.rows)
    return canonical


def _entities_by_row(mentions: DataFrame) -> JoinSide:
    return JoinSide.of(
        mentions.groupBy("row_key").agg(
            collect_set(struct("entity", "context")).alias("entities")
        )
    )


def _extract_mentions(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per document and ``entity``, with the ``row_key`` and a ``context`` hash of the surrounding terms."""
    text, spans = col("text"), col("spans")
    docs = texts.select(
        "row_key", text, monotonically_increasing_id().alias("document")
    )
    docs = docs.withColumn("spans", once(_find_entity_spans(text, policy)))
    # Read one extra character to detect a truncated outermost term. Padding supplies it at the text boundaries.
    padded = concat(lit(" "), text, lit(" "))
    window_size = policy.reach + 1
    before = extract_substrings(
        padded,
        transform(
            spans, lambda s: stretch(s["start"] + 1 - window_size, s["start"] + 1)
        ),
    )
    after = extract_substrings(
        padded,
        transform(spans, lambda s: stretch(s["end"] + 1, s["end"] + 1 + window_size)),
    )
    spans_with_context = arrays_zip(spans, before.alias("before"), after.alias("after"))
    exploded = docs.select("row_key", "document", inline(spans_with_context))
    context_words = matches(
        regexp_replace(concat_ws(" ", "before", "after"), rf"^{TERM}|{TERM}\z", ""),
        TERM,
    )
    value = when(
        spans["kind"].isin("card", "phone"), _digits(spans["value"])
    ).otherwise(lower(spans["value"]))
    entity = xxhash64(spans["kind"], value).alias("entity")
    mentions = exploded.select(
        "row_key",
        "document",
        entity,
        xxhash64(_with_generalisations(context_words, policy)).alias("around"),
    )
    context = xxhash64(sort_array(collect_set("around"))).alias("context")
    return (
        mentions.groupBy("row_key", "document", "entity").agg(context).drop("document")
    )


def _with_generalisations(words: Column, policy: PrivacyPolicy) -> Column:
    """Return the distinct lowercased words and their generalisations."""
    terms = transform(array_distinct(words), lambda word: lower(word))
    return let(
        terms,
        lambda base_terms: array_union(
            base_terms, transform(base_terms, lambda term: policy.generalise(term))
        ),
    )


def _support_counts(prefix: str) -> list[Column]:
    """Return aggregates for the document count and the distinct context count, in which duplicates count once."""
    return [
        count("*").alias(f"{prefix}_documents"),
        count_distinct("context").alias(f"{prefix}_contexts"),
    ]


def _co_occurrences(entity_docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    terms = entity_docs.select(
        "entities", explode(_with_generalisations(col("words"), policy)).alias("term")
    )
    pairs = (
        terms.select("term", inline("entities"))
        .groupBy("entity", "term")
        .agg(*_support_counts("joint"))
    )
    return pairs.filter(col("joint_contexts") >= policy.least_contexts)


def _disclosure_scores(
    pairs: DataFrame, mentions: DataFrame, postings: DataFrame, n_documents: int
) -> DataFrame:
    """Compute the ``share`` of each ``entity``'s information content that a ``term`` discloses; null if that content is zero."""
    entities = JoinSide.of(mentions.groupBy("entity").agg(*_support_counts("entity")))
    doc_frequencies = postings.groupBy("term").agg(count("*").alias("term_documents"))
    terms = JoinSide.of(doc_frequencies.join(pairs.select("term").distinct(), "term"))
    counts = terms.onto(
        entities.onto(pairs, "entity", skewed=True), "term", skewed=True
    )
    n_joint = col("joint_contexts")
    n_term_only = col("term_documents") - col("joint_documents")
    n_with_entity = col("entity_contexts")
    n_without_entity = n_documents - col("entity_documents")
    information_content = -log(n_with_entity / (n_with_entity + n_without_entity))
    mutual_information = (
        log(n_joint / (n_joint + greatest(n_term_only, lit(0)))) + information_content
    )
    return counts.select(
        "entity",
        "term",
        try_divide(mutual_information, information_content).alias("share"),
    )
