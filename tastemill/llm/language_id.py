"""Hierarchical language identification: predict the family, then the language within it.

Both steps use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. Each SVM is trained on only its two classes, so it can focus on the features that separate
closely related languages. The SVMs are trained in parallel, one per task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from tastemill.errors import FitError, ModelTooLargeError
from tastemill.functions.hashing import uniform_hash
from tastemill.llm.batches import arrays_to_list_column
from tastemill.operators.ordering import top_n_per_group
from tastemill.operators.reductions import validate_model_size
from tastemill.sources.tables import small_table

UNDETERMINED = "und"
FEATURE_BITS = 13
MAX_LANGUAGES = 1000

# ISO 639-1 codes by family. Unlisted languages are grouped into the "other" family.
FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fy is lb nb nl nn no sv",
    "Indo-Iranian": "bn fa gu hi mr ne pa ps ur",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
    "Uralic": "et fi hu",
}

_TEXTS_PER_BATCH = 256
_MAX_EPOCHS = 1000
_TOLERANCE = 0.05
# Sigmoid slope, chosen so that a text on an SVM's margin gets a confidence of 95%.
_STEEPNESS = 3.0
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint32,
)

LanguageSplit = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the languages by family, and the SVM weights for each class pair, with the bias last."""

    families: dict[str, tuple[str, ...]]
    machines: dict[LanguageSplit, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_side: int = 1000,
        cost: float = 4.0,
        families: Mapping[str, str] = FAMILIES,
    ) -> LanguageIdentifier:
        """Train on rows with a non-null ``lang`` and a ``text`` containing a letter. Duplicate texts count once.

        Each SVM uses at most ``examples_per_side`` full texts per class, sampled by hash and split
        evenly among the class's languages. ``cost`` is the penalty for margin violations (the SVM's C).
        """
        labelled = docs.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        ).select("lang", "text")
        counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(counts) > MAX_LANGUAGES:
            raise ModelTooLargeError(
                f"the column lang has more than {MAX_LANGUAGES} values"
            )

        family_by_code = {
            code: family for family, codes in families.items() for code in codes.split()
        }
        langs_by_family: dict[str, tuple[str, ...]] = {}
        for lang in sorted(counts):
            family = family_by_code.get(lang.lower().partition("-")[0], "other")
            langs_by_family[family] = (*langs_by_family.get(family, ()), lang)
        class_pairs = [*combinations(langs_by_family.values(), 2)]
        class_pairs += [
            ((a,), (b,))
            for languages in langs_by_family.values()
            for a, b in combinations(languages, 2)
        ]
        validate_model_size((len(class_pairs), 2**FEATURE_BITS))

        examples = _build_training_examples(labelled, counts, examples_per_side)
        return cls(
            langs_by_family,
            (
                _train_classifiers(examples, class_pairs, examples_per_side, cost)
                if class_pairs
                else {}
            ),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a confidence ``score`` and ``family`` for every row, including duplicates.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties are broken by the larger sum of margins, then by name. Empty input returns no rows.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, features in _featurise_batches(batches):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **model.value._decided(features)}
                )

        text = when(col("text").rlike(r"\p{L}"), col("text")).alias("text")
        input_df = docs.select(col("doc_id").cast("bigint"), text)
        return input_df.mapInArrow(
            predict_batches,
            "doc_id bigint, lang_pred string, score double, family string",
        )

    def _decided(self, features: np.ndarray) -> dict[str, pa.Array]:
        language = np.full(len(features), UNDETERMINED, object)
        family = np.full(len(features), None, object)
        score = np.zeros(len(features))
        if self.families:
            best_family, family_confidence = self._tournament(
                features, list(self.families.values())
            )
            for family_idx, (name, languages) in enumerate(self.families.items()):
                indices = np.flatnonzero(
                    (best_family == family_idx) & features.any(axis=1)
                )
                best_lang, lang_confidence = self._tournament(
                    features[indices], [(lang,) for lang in languages]
                )
                language[indices], family[indices] = (
                    np.array(languages, object)[best_lang],
                    name,
                )
                score[indices] = family_confidence[indices] * lang_confidence
        return {
            "lang_pred": pa.array(language),
            "score": pa.array(score),
            "family": pa.array(family, pa.string()),
        }

    def _tournament(
        self, features: np.ndarray, classes: list[tuple[str, ...]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most one-vs-one votes, and its lowest pairwise confidence."""
        margins = np.zeros((len(features), len(classes), len(classes)))
        for (a, left), (b, right) in combinations(enumerate(classes), 2):
            weights = self.machines[left, right]
            margins[:, a, b] = (
                np.einsum("tf,f->t", features, weights[:-1]) + weights[-1]
            )
            margins[:, b, a] = -margins[:, a, b]
        winner = ((margins > 0).sum(axis=2) + np.tanh(margins.mean(axis=2)) / 2).argmax(
            axis=1
        )
        winner_margins = np.where(np.eye(len(classes), dtype=bool), np.inf, margins)[
            np.arange(len(features)), winner
        ]
        return winner, (1 + np.tanh(_STEEPNESS * winner_margins.min(axis=1) / 2)) / 2


def _build_training_examples(
    labelled: DataFrame, counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Return sparse features for up to ``max_examples`` texts per language, with a 1-based ``rank``."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _featurise_batches(batches):
            indices = [np.flatnonzero(row).astype(np.int32) for row in features]
            values = arrays_to_list_column(
                [row[nonzero] for row, nonzero in zip(features, indices)]
            )
            yield batch.drop_columns("text").append_column(
                "places", arrays_to_list_column(indices)
            ).append_column("values", values)

    fractions = [
        (lang, (2 * max_examples + 200) / count) for lang, count in counts.items()
    ]
    fractions_df = broadcast(
        small_table(labelled.sparkSession, fractions, "lang string, share double")
    )
    sampled = (
        labelled.withColumn("draw", uniform_hash("text", 0))
        .join(fractions_df, "lang")
        .filter("draw < share")
    )
    schema = "lang string, draw double, places array<int>, values array<float>"
    featurised = sampled.select("lang", "draw", "text").mapInArrow(featurise, schema)
    return top_n_per_group(
        featurised.dropDuplicates(["lang", "draw"]), "lang", ["draw"], max_examples
    )


def _train_classifiers(
    examples: DataFrame,
    class_pairs: list[LanguageSplit],
    max_examples: int,
    cost: float,
) -> dict[LanguageSplit, np.ndarray]:
    def train(pair_examples: pa.Table) -> pa.Table:
        weights = _fit_linear_svm(
            pair_examples.sort_by([("draw", "ascending"), ("lang", "ascending")]), cost
        )
        return pa.table(
            {
                "duel": pair_examples["duel"][:1],
                "weights": arrays_to_list_column([weights]),
            }
        )

    labels = [
        (lang, pair_id, sign, max(max_examples // len(languages), 1))
        for pair_id, classes in enumerate(class_pairs)
        for languages, sign in zip(classes, (1, -1))
        for lang in languages
    ]
    labels_df = broadcast(
        small_table(
            examples.sparkSession, labels, "lang string, duel int, sign int, quota int"
        )
    )
    by_pair = (
        examples.join(labels_df, "lang")
        .filter("rank <= quota")
        .repartitionById(len(class_pairs), "duel")
        .groupBy("duel")
    )
    fitted = by_pair.applyInArrow(train, "duel int, weights array<float>").toArrow()
    return {
        class_pairs[pair_id.as_py()]: weights.values.to_numpy()
        for pair_id, weights in zip(fitted["duel"], fitted["weights"])
    }


def _fit_linear_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit weights and bias under squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    indices = [np.append(x.values, 2**FEATURE_BITS) for x in examples["places"]]
    signed = [
        sign * np.append(x.values, 1.0)
        for sign, x in zip(examples["sign"].to_numpy(), examples["values"])
    ]
    weights = np.zeros(2**FEATURE_BITS + 1)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        violation = 0.0
        for row in rng.permutation(len(duals)):
            # The squared norm is 2: feature vectors have unit norm, and the bias term adds 1.
            step = max(
                (1 - weights[indices[row]] @ signed[row] - ridge * duals[row])
                / (2 + ridge),
                -duals[row],
            )
            if step:
                duals[row] += step
                weights[indices[row]] += step * signed[row]
                violation = max(violation, abs(step) * (2 + ridge))
        if violation < _TOLERANCE:
            return weights.astype(np.float32)
    raise FitError(
        f"a support vector machine did not converge in {_MAX_EPOCHS} epochs; lower the cost"
    )


def _featurise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_BATCH):
            chunk = batch.slice(start, _TEXTS_PER_BATCH)
            texts = pc.utf8_lower(chunk["text"]).cast(pa.binary()).to_pylist()
            yield chunk, np.array([_ngram_features(text or b"") for text in texts])


def _ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of the letters' hashed byte 1- to 3-grams; zeros if none."""
    letters = _LETTERS_ONLY.take(np.frombuffer(b" " + text + b" ", np.uint8))
    letters = letters[
        np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE))
    ]
    bigrams = letters[:-1] << 8 | letters[1:]
    ngrams = np.concatenate([letters[1:], bigrams, bigrams[:-1] << 8 | letters[2:]])
    counts = np.bincount(
        ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS), minlength=2**FEATURE_BITS
    )
    return np.sqrt(counts.astype(np.float32) / max(len(ngrams), 1))
