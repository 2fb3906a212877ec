"""Pure Python reference implementations of the corpus operators, and a synthetic text generator."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = "row spans term size count score kept host words node position key tokens weight source_key row_key".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share any."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghjklmnpqrstvwxz", k=7)) for _ in range(n_words)
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    matched_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(matched_spans, key=lambda span: span[1])


def compute_span_digest(text: str | None, rules: dict) -> tuple:
    matched_spans = spans(text, rules)
    counts = Counter(kind for kind, _, _ in matched_spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join(":".join(map(str, span)) for span in matched_spans)
    )


def to_span_tuples(span_rows: list) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in span_rows]


def compute_contamination(
    texts: dict[int, str | None], items: list[tuple]
) -> dict[int, tuple[int, int, set]]:
    """Return each document's word count, matched word count and matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if item_tokens := tokenize(text):
            for i in range(max(len(item_tokens) - 12, 1)):
                items_by_ngram[item_tokens[i : i + 13]].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for width in {len(ngram) for ngram in items_by_ngram}:
            for i in range(len(tokens) - width + 1):
                if tokens[i : i + width] in items_by_ngram:
                    matched_positions.update(range(i, i + width))
                    matched_items |= items_by_ngram[tokens[i : i + width]]
        result[doc_id] = len(tokens), len(matched_positions), matched_items - {None}
    return result


def find_duplicate_components(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum ID in its component, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        shingles[doc_id] = {
            " ".join(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
        } - {""}
    labels = {doc_id: doc_id for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            shingles_a
            and 100 * len(shingles_a) >= threshold_pct * len(shingles_b)
            and labels[a] != labels[b]
        ):
            n_shared = len(shingles_a & shingles_b)
            if 100 * n_shared >= threshold_pct * (
                len(shingles_a) + len(shingles_b) - n_shared
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in texts}
