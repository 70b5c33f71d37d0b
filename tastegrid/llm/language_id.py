"""Language identification by hierarchical classification (Goutte, Léger and Carpuat 2014).

The first stage predicts the language family, and the second a language within it. Each stage uses one-vs-one voting
among linear support vector machines (SVMs) over hashed byte n-grams. An SVM trained on only two similar languages can
concentrate its weights on the few n-grams that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import (
    flatten_lists,
    list_parent_indices,
    factorize_sorted,
    to_lists,
)
from tastegrid.llm.rows import CHUNK_BYTES, apply_chunked_udf, with_struct_fields
from tastegrid.llm.samples import sample_texts
from tastegrid.llm.words import LETTERS, SPACE, concat_text_bytes

UNDETERMINED = "und"
# Families of closely related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv ms su tl",
}
FAMILY_BY_LANGUAGE = {
    language: family
    for family, languages in LANGUAGE_FAMILIES.items()
    for language in languages.split()
}

_HAS_LETTER = r"text rlike r'\p{L}'"
_FEATURE_BITS = 12
_NGRAM_BYTES = (2, 4)
_BYTES_PER_STEP = 2 * CHUNK_BYTES
_SNIPPET_WORDS = 6
_SVM_COST = 1.0
_MAX_EPOCHS = 30
# Steepness of the sigmoid that maps margins to confidence: a margin of 1 gives 0.98.
_CONFIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class Vote:
    """One-vs-one classifier: a positive margin from SVM `m` favors candidate `pairs[m, 0]` over `pairs[m, 1]`."""

    candidates: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> "Vote":
        """Fit a linear SVM for every pair of classes in the given rows."""
        classes = np.unique(labels[rows])
        pairs = np.array(list(combinations(range(len(classes)), 2)), np.int64).reshape(
            -1, 2
        )
        weights = np.zeros((len(pairs), features.shape[1]), np.float32)
        for svm_index, class_pair in enumerate(classes[pairs]):
            pair_rows = rows[np.isin(labels[rows], class_pair)]
            weights[svm_index] = _fit_linear_svm(
                features,
                pair_rows,
                np.where(labels[pair_rows] == class_pair[0], 1.0, -1.0),
            )
        return cls(classes, pairs, weights)

    def hold(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence based on its minimum margin, which also breaks ties."""
        n_votes = np.zeros((len(self.candidates), len(features)))
        min_margins = np.full(n_votes.shape, np.inf)
        for pair, margins in zip(
            self.pairs, self.weights.astype(np.float64) @ features.T
        ):
            pair_margins = np.stack([margins, -margins])
            n_votes[pair] += pair_margins > 0
            min_margins[pair] = np.minimum(min_margins[pair], pair_margins)
        confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SCALE * min_margins / 2)
        best_indices = np.argmax(2 * n_votes + confidence, axis=0)
        return (
            self.candidates[best_indices],
            confidence[best_indices, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage model with a family classifier and one language classifier per family."""

    languages: list[str]
    among_families: Vote
    within_family: list[Vote]

    def predict(self, texts: pa.Array) -> dict:
        """Return `lang_pred` and `score` for a chunk of texts."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(_has_letter(texts))
        if self.languages and len(rows):
            features = _extract_features(texts.take(rows))
            families, family_confidence = self.among_families.hold(features)
            for family in np.unique(families):
                in_family = families == family
                predictions[rows[in_family]], confidence = self.within_family[
                    family
                ].hold(features[in_family])
                scores[rows[in_family]] = family_confidence[in_family] * confidence
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predictions),
            "score": scores.round(9),
        }


def fit(
    labeled_docs: DataFrame,
    sample_size: int = 2000,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train on `text` and `lang` of at most `sample_size` documents, sampled by hash and balanced across languages.

    Each document yields two examples: its full text, and a snippet from the middle so the model handles short texts.
    Rows with a null id, a null language or no letters are ignored. Languages missing from `family_by_language` are
    grouped into one family.
    """
    valid_df = labeled_docs.filter(
        f"doc_id is not null and lang is not null and {_HAS_LETTER}"
    )
    sample = sample_texts(
        valid_df.selectExpr("doc_id", "string(lang) as label"),
        valid_df,
        sample_size,
        evenly=True,
    )
    snippet_expr = (
        f"array_join(slice(words, 1 + size(words) div 2, {_SNIPPET_WORDS}), ' ')"
    )
    sample = sample.selectExpr("*", r"split(text, r'\s+') as words")
    sample = sample.selectExpr(
        "doc_id", "label", f"posexplode(array(text, {snippet_expr})) as (part, text)"
    )
    sample = with_struct_fields(
        sample,
        apply_chunked_udf(
            _extract_sparse_features,
            "cells array<smallint>, values array<float>",
            "text",
        ),
    )
    sample = (
        sample.drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("doc_id", "label", "part")])
    )

    features = np.zeros((len(sample), 1 << _FEATURE_BITS), np.float32)
    features[list_parent_indices(sample["cells"]), flatten_lists(sample["cells"])] = (
        flatten_lists(sample["values"])
    )
    languages, labels = factorize_sorted(sample["label"])
    languages = languages.to_pylist()
    families = np.unique(
        [family_by_language.get(language, "") for language in languages],
        return_inverse=True,
    )[1][labels]
    within_family = [
        Vote.fit(features, labels, np.flatnonzero(families == family))
        for family in np.unique(families)
    ]
    return LanguageModel(
        languages, Vote.fit(features, families, np.arange(len(labels))), within_family
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, a confidence from 0 to 1, to every row. Reads only `text` and does not shuffle.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no languages. Exact ties go
    to the language that sorts first. Duplicate rows get the same result. Null ids and other columns pass through;
    empty input returns no rows.
    """
    return with_struct_fields(
        docs, apply_chunked_udf(model.predict, "lang_pred string, score double", "text")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where `identify_language` predicts a language scoring at least `min_score`. The schema is unchanged.

    A model with no languages cannot score texts, so it drops only those that are null or have no letters.
    """
    if not model.languages:
        return docs.filter(_HAS_LETTER)
    scored_df = identify_language(
        docs.select(F.struct("*").alias("original"), "text"), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("original.*")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies, so that every row is a unit vector."""
    text_bytes, offsets = concat_text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(text_bytes.translate(LETTERS) + b" " * 3, np.uint8)
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.int64)
    # Counting uses about 40 bytes of memory per input byte, so very long texts are processed in chunks.
    for start in range(0, len(text_bytes), _BYTES_PER_STEP):
        n_bytes = np.diff(offsets.clip(start, start + _BYTES_PER_STEP))
        counts += _count_ngrams(data[start : start + _BYTES_PER_STEP + 3], n_bytes)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_ngrams(data: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Count the hashed n-grams starting in each text's `n_bytes`, one row per text. `data` ends with 3 lookahead bytes."""
    four_grams = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    # An n-gram ends at the first space after its start, so it never crosses a text boundary.
    in_word = data != SPACE
    is_valid = {2: in_word[:-3] | in_word[1:-2], 4: in_word[1:-2] & in_word[2:-1]}
    row_offsets = np.repeat(
        np.arange(len(n_bytes), dtype=np.uint32) << _FEATURE_BITS, n_bytes
    )
    flat_indices = [
        (
            row_offsets
            | (four_grams << 8 * (4 - length) | 4 - length) * np.uint32(0x9E3779B1)
            >> 32 - _FEATURE_BITS
        )[is_valid[length]]
        for length in _NGRAM_BYTES
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(n_bytes) << _FEATURE_BITS
    ).reshape(len(n_bytes), -1)


def _extract_sparse_features(texts: pa.Array) -> dict:
    features = _extract_features(texts).astype(np.float32)
    rows, columns = np.nonzero(features)
    lengths = np.bincount(rows, minlength=len(texts))
    return {
        "cells": to_lists(pa.array(columns), lengths),
        "values": to_lists(pa.array(features[rows, columns]), lengths),
    }


def _fit_linear_svm(
    features: np.ndarray, rows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a soft-margin linear SVM by dual coordinate descent (Hsieh et al. 2008) and return its weights."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for i in rng.permutation(len(rows)):
            example, target = features[rows[i]], targets[i]
            dual = min(max(duals[i] + 1 - target * (weights @ example), 0), _SVM_COST)
            if dual != duals[i]:
                weights += np.float32((dual - duals[i]) * target) * example
                duals[i] = dual
        if abs(duals - previous_duals).max() < 0.01:
            break
    return weights
