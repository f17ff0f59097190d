"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) over hashed character n-grams. Each family
has a one-vs-rest classifier. Within a family the classifiers are one-vs-one, since an SVM trained
on only two closely related languages can focus on the features that distinguish them.
"""

import json
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    map_batches,
    sanitize_text,
)

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "finnic": "et fi".split(),
    "turkic": "az kk ky tk tr tt uz".split(),
    "indic": "hi mr ne sa".split(),
    "malayic": "id jv ms su".split(),
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHARS_PER_CHUNK = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Word counts of the excerpts added for each training text, so the model also handles short texts.
_EXCERPT_WORDS = (3, 12)

# Classes with more languages than this are downsampled to bound the size of a training task.
_LANGUAGES_PER_CLASS = 6

# Chosen so that a text lying exactly on an SVM's margin gets a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0

_EXAMPLES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "draw": pa.int64(),
        "features": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})

# The languages in one class of a binary classifier, and a text's n-gram (indices, values).
LanguageGroup = tuple[str, ...]
SparseVector = tuple[np.ndarray, np.ndarray]

# Sentinel for the "rest" class of a one-vs-rest classifier.
OTHER_LANGUAGES: LanguageGroup = ()


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and SVM weights keyed by (positive, negative) class."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidences."""
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = ngram_vector(text)
        family, family_margin = self._family(vector)
        language, margin = self._member(family, vector)
        return language, _margin_to_confidence(family_margin) * _margin_to_confidence(
            margin
        )

    def _family(self, vector: SparseVector) -> tuple[LanguageGroup, float]:
        """Return the family with the largest margin, and half the gap to the second largest."""
        if len(self.families) == 1:
            return self.families[0], math.inf
        margins = {
            family: self._margin(family, OTHER_LANGUAGES, vector)
            for family in self.families
        }
        best, second_best, *_ = sorted(margins, key=margins.get, reverse=True)
        return best, (margins[best] - margins[second_best]) / 2

    def _member(self, family: LanguageGroup, vector: SparseVector) -> tuple[str, float]:
        """Return the language with the most votes and its minimum margin, which breaks ties."""
        votes = dict.fromkeys(family, 0)
        min_margins = dict.fromkeys(family, math.inf)
        for pos, neg in combinations(family, 2):
            margin = self._margin((pos,), (neg,), vector)
            votes[pos if margin >= 0 else neg] += 1
            min_margins[pos], min_margins[neg] = min(min_margins[pos], margin), min(
                min_margins[neg], -margin
            )
        best = max(
            family, key=lambda language: (votes[language], min_margins[language])
        )
        return best, min_margins[best]

    def _margin(
        self, positive: LanguageGroup, negative: LanguageGroup, vector: SparseVector
    ) -> float:
        features, values = vector
        return float(self.machines[positive, negative].take(features) @ values)


def ngram_vector(text: str) -> SparseVector:
    """Return a unit vector of the square roots of hashed 1- to 4-gram relative frequencies.

    Case is ignored, and ASCII digits and punctuation are treated as word separators.
    """
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    code_points = np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), "<u4"
    )
    counts = np.zeros(_NUM_FEATURES, np.uint32)
    for offset in range(0, len(code_points), _CHARS_PER_CHUNK):
        chunk = code_points[offset : offset + _CHARS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for i in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ (hashes[:-1] >> 15) ^ chunk[i:]) * _HASH_MULTIPLIER
            np.add.at(
                counts, hashes[:_CHARS_PER_CHUNK] >> (32 - _FEATURE_BITS), np.uint32(1)
            )
    features = np.flatnonzero(counts > 0).astype(np.int32)
    counts = counts[features]
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)


def has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_language: int = 1000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to ``texts_per_language`` distinct texts per label.

    Texts are sampled by hash, so the model does not depend on row order. Rows with no label or no
    letters are skipped; if no rows remain, the model has no languages. Each classifier is trained
    in its own task and takes 256 KB.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter())
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    labelled = labelled.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1 << 52)))
    text_counts = dict(
        labelled.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    )

    family_by_language = {
        member: name for name, members in families.items() for member in members
    }
    languages_by_family = {}
    for language in sorted(text_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    model_families = [tuple(members) for members in languages_by_family.values()]
    class_pairs = [
        (family, OTHER_LANGUAGES)
        for family in model_families
        if len(model_families) > 1
    ]
    class_pairs += [
        ((pos,), (neg,))
        for family in model_families
        for pos, neg in combinations(family, 2)
    ]
    if not class_pairs:
        return LanguageModel(model_families, {})

    sample = _downsample_by_language(labelled, text_counts, texts_per_language)
    examples = map_batches(sample, _build_training_examples, _EXAMPLES_SCHEMA)
    training_rows = examples.select(
        "*", F.inline(_classifiers_by_language(class_pairs, text_counts)[F.col("lang")])
    )
    training_rows = training_rows.filter(F.xxhash64("draw") % F.col("one_in") == 0)

    def train_classifier(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("draw", "ascending"), ("lang", "ascending")]
        )
        weights = _train_linear_svm(sorted_examples, cost)
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    by_classifier = training_rows.repartitionById(len(class_pairs), "duel").groupBy(
        "duel"
    )
    trained = by_classifier.applyInArrow(
        train_classifier, "duel int, weights binary"
    ).collect()
    classifiers = dict.fromkeys(class_pairs, np.zeros(_NUM_FEATURES, np.float32))
    classifiers |= {
        class_pairs[pair_id]: np.frombuffer(weights, np.float32)
        for pair_id, weights in trained
    }
    return LanguageModel(model_families, classifiers)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, based only on the untruncated ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the label that sorts first. Duplicate rows and other columns are
    preserved, except existing columns with these two names. Empty input returns an empty DataFrame.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Batches:
        for texts in batches:
            predictions = [model.predict(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_struct_array(
                pa.array(predictions, pa.struct(_PREDICTION_SCHEMA))
            )

    return with_computed_columns(
        docs, sanitize_text(), predict_batches, _PREDICTION_SCHEMA
    )


def _downsample_by_language(
    labelled: DataFrame, text_counts: Mapping[str, int], max_texts: int
) -> DataFrame:
    """Keep up to ``max_texts`` per language, pre-sampling slightly more before the shuffle."""
    fractions = [(1.3 * max_texts + 30) / count for count in text_counts.values()]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sample = labelled.filter(F.col("draw") < fraction * (1 << 52)).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sample.withColumn("rank", rank).filter(F.col("rank") <= max_texts).drop("rank")
    )


def _margin_to_confidence(margin: float) -> float:
    return (1 + math.tanh(_CONFIDENCE_SLOPE * margin / 2)) / 2


def _classifiers_by_language(
    class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    languages: Collection[str],
) -> Column:
    """Map each language to its classifiers, with its label sign and sampling rate (1/``one_in``)."""
    entries = {language: [] for language in languages}
    for pair_id, (positive, negative) in enumerate(class_pairs):
        for class_languages, sign in (
            (positive, 1),
            (negative or entries.keys() - positive, -1),
        ):
            downsample_factor = math.ceil(len(class_languages) / _LANGUAGES_PER_CLASS)
            for language in class_languages:
                entries[language].append(
                    {"duel": pair_id, "sign": sign, "one_in": downsample_factor}
                )
    schema = "map<string, array<struct<duel: int, sign: int, one_in: int>>>"
    return F.from_json(F.lit(json.dumps(entries)), schema)


def _build_training_examples(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for doc in batch.to_pylist():
            words = doc["text"].split()
            start = doc["draw"] % len(words)
            excerpts = [
                " ".join(words[start : start + size]) for size in _EXCERPT_WORDS
            ]
            for i, text in enumerate([doc["text"], *excerpts]):
                if any(map(str.isalpha, text)):
                    rows.append((doc["lang"], 8 * doc["draw"] + i, *ngram_vector(text)))
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_EXAMPLES_SCHEMA))
        )


def _train_linear_svm(
    examples: pa.Table, cost: float, max_epochs: int = 40
) -> np.ndarray:
    """Train a linear SVM with hinge loss using dual coordinate descent (Hsieh et al. 2008).

    Class weights are balanced. There is no intercept; frequent n-grams serve as the bias term.
    """
    labels = examples["sign"].to_numpy()
    costs = cost * len(labels) / (2 * np.bincount(labels > 0)[(labels > 0).astype(int)])
    rows = zip(
        examples["features"].to_numpy(), examples["values"].to_numpy(), labels.tolist()
    )
    signed_vectors = [(features, values * label) for features, values, label in rows]

    weights = np.zeros(_NUM_FEATURES, np.float32)
    alphas = [0.0] * len(signed_vectors)
    rng = np.random.default_rng(0)
    costs = costs.tolist()
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(signed_vectors)).tolist():
            features, values = signed_vectors[i]
            unclipped_alpha = alphas[i] + 1 - float(weights.take(features) @ values)
            if step := min(max(unclipped_alpha, 0.0), costs[i]) - alphas[i]:
                weights[features] += step * values
                alphas[i] += step
                max_step = max(max_step, abs(step))
        if max_step < 0.1:
            break
    return weights
