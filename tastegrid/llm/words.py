"""Vectorized word tokenization and hashing over the UTF-8 bytes of a chunk of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.arrays import concat_ranges, run_starts
from tastegrid.llm.rows import CHUNK_ROW_BITS

SPACE = ord(" ")
WHITESPACE = " \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)

# An odd multiplier (2^64 divided by the golden ratio) and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, with `fold_case`, A-Z to a-z."""
    upper = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


# Tokenization modes. A word is a run of non-whitespace (verbatim or lower-cased), of letters and digits,
# or of letters only. All non-ASCII characters are treated as letters.
VERBATIM = _build_translation_table(WHITESPACE, fold_case=False)
LOWER_CASED = _build_translation_table(WHITESPACE, fold_case=True)
ALPHANUMERIC = _build_translation_table(_ASCII_NON_ALPHANUMERIC, fold_case=True)
LETTERS = _build_translation_table(
    _ASCII_NON_ALPHANUMERIC + string.digits, fold_case=True
)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, prefixing each with a space and treating nulls as empty.

    Return the bytes and the offsets of those spaces, followed by the end offset.
    """
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    prefixed = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), space
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(prefixed), dtype=np.int64))
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts after byte `offsets[t]`; its first word is at `firsts[t]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize the texts. Null texts produce no words."""
        text_bytes, offsets = concat_text_bytes(texts)
        data = np.frombuffer(
            text_bytes.translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(data, starts, ends, offsets, np.searchsorted(starts, offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def gram_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each n-gram. N-grams never span texts."""
        ngram_counts = np.maximum(self.counts - ngram_size + 1, 0)
        return concat_ranges(self.firsts[:-1], ngram_counts), np.repeat(
            np.arange(len(ngram_counts)), ngram_counts
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in eight-byte blocks."""
        blocks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            n_extra_blocks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_extra_blocks)
            offsets = 8 * concat_ranges(1, n_extra_blocks)
            extra_blocks = (
                blocks[self.starts[word_idx] + offsets]
                & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            block_hashes = mix(mix(extra_blocks) + offsets.astype(np.uint64))
            hashes[long_words] += np.add.reduceat(
                block_hashes, np.cumsum(n_extra_blocks) - n_extra_blocks
            )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(0, np.cumsum(self.ends - self.starts))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.tobytes().translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def phrases(self, start_idx: np.ndarray, stop_idx: np.ndarray) -> list[bytes]:
        """Join the words in each range `[start_idx, stop_idx)` with single spaces."""
        in_word = self.data != SPACE
        normalized = self.data[1:][in_word[1:] | in_word[:-1]].tobytes()
        offsets = np.append(0, np.cumsum(self.ends - self.starts + 1))
        starts = offsets[start_idx]
        return [
            normalized[start:end]
            for start, end in zip(
                starts.tolist(), np.maximum(offsets[stop_idx] - 1, 0).tolist()
            )
        ]

    def code_points(self, positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets within the corresponding texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_idx] + 1
        return (
            positions
            - text_starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, text_starts)
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a rolling hash of each n-gram that depends on its words and their order, but not on its position."""
    powers, inverses = (
        np.full(len(hashes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return mix((prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts])


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to non-negative int64 values, leaving the high bits free for a row index within a chunk."""
    return (hashes >> CHUNK_ROW_BITS).view(np.int64)


def count_hashes_per_row(
    hashes: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (chunk row, hash) pair, returning rows, hashes and counts sorted by row and hash.

    The hashes must come from `truncate_hashes`.
    """
    hash_bits = 64 - CHUNK_ROW_BITS
    pairs = np.sort(row_idx.astype(np.uint64) << hash_bits | hashes.view(np.uint64))
    starts = run_starts(pairs)
    distinct = pairs[starts]
    rows = distinct >> hash_bits
    values = distinct & ((1 << hash_bits) - 1)
    return (
        rows.view(np.int64),
        values.view(np.int64),
        np.diff(starts, append=len(pairs)),
    )
