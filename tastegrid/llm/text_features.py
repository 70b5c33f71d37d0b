"""Language-agnostic surface features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tastegrid.llm.words import (
    LOWER_CASED,
    WHITESPACE,
    Words,
    hash_ngrams,
    truncate_hashes,
    count_hashes_per_row,
    concat_text_bytes,
)

# Character classes. Any other ASCII character counts as a symbol.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE.replace("\n", "").encode(),
    "line_feed": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *(f"{name}_share" for name in (*_CHAR_CLASSES, "symbol")),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_triple_share",
    "top_triple_share",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order; zeros for null or empty text."""
    words = Words.of(texts, LOWER_CASED)
    hashes = words.hashes()
    word_rows = words.owners
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def average_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / n_words

    def compute_repetition_ratios(
        ngram_hashes: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices, _, counts = count_hashes_per_row(
            truncate_hashes(ngram_hashes), row_indices
        )
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, row_indices, counts - 1)
        return average_per_word(row_indices, counts - 1), max_repeats / n_words

    trigram_starts, trigram_rows = words.gram_starts(3)
    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    word_features = (
        np.log1p(words.counts),
        average_per_word(word_rows, lengths),
        average_per_word(word_rows[lengths <= 3]),
        average_per_word(word_rows[1:][is_consecutive_repeat]),
        *compute_repetition_ratios(hashes, word_rows),
        *compute_repetition_ratios(
            hash_ngrams(hashes, trigram_starts, 3), trigram_rows
        ),
    )
    return np.column_stack([_char_class_shares(texts), *word_features])


def _char_class_shares(texts: pa.Array) -> np.ndarray:
    text_bytes, offsets = concat_text_bytes(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) << 8, np.diff(offsets)
    ) | np.frombuffer(text_bytes, np.uint8)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(
        len(texts), 256
    )
    byte_counts[:, ord(" ")] -= 1
    class_counts = np.column_stack(
        [
            byte_counts[:, list(class_bytes)].sum(axis=1)
            for class_bytes in _CHAR_CLASSES.values()
        ]
    )
    n_bytes = byte_counts.sum(axis=1)
    return (
        np.column_stack([class_counts, n_bytes - class_counts.sum(axis=1)])
        / np.maximum(n_bytes, 1)[:, None]
    )
