"""Exact substring deduplication by super-k-mer partitioning, as in k-mer counting (Li et al. 2013; Deorowicz et al. 2015).

A window's minimiser is the smallest hash of its short word n-grams, so identical windows share a minimiser, as do most
adjacent windows. Consecutive windows with the same minimiser form a *segment* (a super-k-mer, stored in `strands`),
which is shuffled as one string to that minimiser's bucket. This shuffles about 3x the input size, compared with 35x for
individual windows. Each bucket sorts its windows to count them. Source positions are not included, so a passage is
shuffled once per task rather than once per occurrence.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import list_parent_indices, positions_in_runs, to_lists
from tastegrid.functions.hashing import SEED
from tastegrid.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_results,
    select_with_row_key,
    take_row_keys,
    map_chunks,
    apply_chunked_udf,
    iter_text_chunks,
    with_struct_fields,
)
from tastegrid.llm.sieve import Sieve
from tastegrid.llm.words import VERBATIM, Words, mix, hash_ngrams
from tastegrid.operators.joins import join_dimensions
from tastegrid.operators.sizing import by_piece, shuffle_partitions
from tastegrid.sources.workspace import materialize

NGRAM_WORDS = 4
# Target input text size per bucket; the bucket's segments are about three times as large.
TEXT_BYTES_PER_BUCKET = 2 << 20
# A task combines identical segments and flushes once it has buffered this many distinct ones.
SEGMENTS_PER_BATCH = 100_000
# An n-gram is a hot key if its segments would fill half a bucket and it occurs at least this many times.
MIN_HOT_OCCURRENCES = 500
_SAMPLES_PER_HOT_NGRAM = 20
_BYTES_PER_WORD = 7
_MAX_UINT64 = np.iinfo(np.uint64).max
_SPAN_SCHEMA = "struct<start: int, end: int>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Add `kept_text`, `n_words`, `n_removed` and `removed_spans` (zero-based word offsets, end exclusive) to each row.

    Text is split on ASCII whitespace and words are compared verbatim. A word is removed if it is part of a sequence of
    `window` words that also occurs elsewhere in the input, including in the same text. All occurrences are removed,
    and the remaining words are joined with single spaces.

    Null or empty text has no words, and nothing is removed from text shorter than the window. Windows in duplicate rows
    count as repeats. Null ids and other columns are preserved, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select("text")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET),
    )
    segmenter = _TextSegmenter(
        window, n_buckets, _find_hot_ngrams(texts, window, n_bytes / n_buckets)
    )

    packed_segments = texts.mapInArrow(segmenter.ship, "bucket int, strands binary")
    bucket_results = by_piece(packed_segments, "bucket", n_buckets).applyInArrow(
        segmenter.bucket_counter(),
        "digest binary, short_digest bigint, start int, end int",
    )
    repeated_spans = materialize(bucket_results)

    bloom_filter = Sieve.of(repeated_spans, "short_digest")
    locations = map_chunks(
        select_with_row_key(docs),
        lambda chunk: segmenter.locate(chunk, bloom_filter),
        f"{ROW_KEY_SCHEMA}, digest binary, at int",
    )
    located_spans = join_dimensions(
        materialize(locations), {"digest": repeated_spans.drop("short_digest")}
    )
    spans = located_spans.groupBy(*ROW_KEY).agg(
        F.expr(
            "collect_set(struct(at + start as start, at + end as end)) removed_spans"
        )
    )
    schema = f"kept_text string, n_words bigint, n_removed bigint, removed_spans array<{_SPAN_SCHEMA}>"
    return with_struct_fields(
        join_results(docs, spans),
        apply_chunked_udf(_remove_spans, schema, "text", "removed_spans"),
    )


def _find_hot_ngrams(texts: DataFrame, window: int, bytes_per_bucket: float) -> Sieve:
    """Find n-grams that would cause bucket skew as minimisers. Sampling affects only partitioning, not window counts."""
    ngram_size = min(NGRAM_WORDS, window)
    threshold = max(MIN_HOT_OCCURRENCES, bytes_per_bucket / (window * _BYTES_PER_WORD))
    fraction = min(1.0, _SAMPLES_PER_HOT_NGRAM / threshold)

    def count_ngrams(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"], VERBATIM)
        ngrams, counts = np.unique(
            hash_ngrams(words.hashes(), words.gram_starts(ngram_size)[0], ngram_size),
            return_counts=True,
        )
        return {"gram": ngrams.view(np.int64), "n": counts}

    partial_counts = map_chunks(
        texts.sample(fraction, SEED), count_ngrams, "gram bigint, n bigint"
    )
    return Sieve.of(
        partial_counts.groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= threshold * fraction),
        "gram",
    )


@dataclass(frozen=True)
class _TextSegmenter:
    """Splits texts into segments deterministically, so every pass over the corpus produces the same segments."""

    window: int
    n_buckets: int
    hot: Sieve

    def strands(
        self, words: Words
    ) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Return the segments with their buckets, row indices and first word indices."""
        window_starts, row_indices = words.gram_starts(self.window)
        minimisers = self._minimisers(words.hashes(), window_starts)
        is_run_start = np.ones(len(window_starts), dtype=bool)
        is_run_start[1:] = (minimisers[1:] != minimisers[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        # The minimiser never changes in periodic text. Capping the length gives identical segments, shuffled only once.
        first_windows = np.flatnonzero(
            positions_in_runs(np.cumsum(is_run_start)) % (2 * self.window) == 0
        )
        segment_ends = (
            window_starts[first_windows]
            + np.diff(first_windows, append=len(window_starts))
            + self.window
            - 1
        )
        buckets = mix(minimisers[first_windows]) % self.n_buckets
        return (
            words.phrases(window_starts[first_windows], segment_ends),
            buckets,
            row_indices[first_windows],
            window_starts[first_windows],
        )

    def _minimisers(self, hashes: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        """Compute each window's minimiser, skipping hot n-grams. If all are hot, use n-grams 3/4 the window's length."""
        minimisers = self._least_gram(
            hashes, min(NGRAM_WORDS, self.window), skip_hot=True
        )[window_starts]
        if (all_hot := minimisers == _MAX_UINT64).any():
            minimisers[all_hot] = self._least_gram(
                hashes, self.window - self.window // 4, skip_hot=False
            )[window_starts[all_hot]]
        return minimisers

    def _least_gram(self, hashes: np.ndarray, gram: int, skip_hot: bool) -> np.ndarray:
        min_hashes = hash_ngrams(hashes, np.arange(len(hashes) - gram + 1), gram)
        if skip_hot:
            min_hashes[self.hot.passes(min_hashes)] = _MAX_UINT64
        width = 1
        ngrams_per_window = self.window - gram + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes

    def ship(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's segments as compressed lines per bucket. A duplicated segment is written twice."""
        segment_counts = Counter()
        for chunk in iter_text_chunks(batches):
            segments, buckets, _, _ = self.strands(Words.of(chunk["text"], VERBATIM))
            segment_counts.update(zip(buckets.tolist(), segments))
            if len(segment_counts) >= SEGMENTS_PER_BATCH:
                yield _pack_segments(segment_counts)
                segment_counts.clear()
        yield _pack_segments(segment_counts)

    def bucket_counter(self):
        """Return a grouped-map function that finds the spans covered by repeated windows in a bucket's segments."""
        window = self.window

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_counts = Counter()
            for batch in batches:
                for compressed in batch["strands"]:
                    segment_counts.update(
                        zstandard.decompress(compressed.as_py()).split(b"\n")
                    )
            yield _find_repeated_spans(segment_counts, window)

        return process_bucket

    def locate(self, chunk: pa.RecordBatch, wanted: Sieve) -> dict:
        """Return the row key, digest and word offset of each segment that may contain a repeated window."""
        words = Words.of(chunk["text"], VERBATIM)
        segments, _, row_indices, segment_starts = self.strands(words)
        digests, short_digests = _hash_segments(segments)
        candidates = np.flatnonzero(wanted.passes(short_digests))
        offsets = segment_starts[candidates] - words.firsts[row_indices[candidates]]
        return {
            **take_row_keys(chunk, row_indices[candidates]),
            "digest": digests.take(candidates),
            "at": offsets,
        }


def _pack_segments(segment_counts: Counter) -> pa.RecordBatch:
    segments_by_bucket = defaultdict(list)
    for (bucket, segment), count in segment_counts.items():
        segments_by_bucket[bucket] += [segment] * min(count, 2)
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = [
        compressor.compress(b"\n".join(segments))
        for segments in segments_by_bucket.values()
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(list(segments_by_bucket), pa.int32()),
            "strands": pa.array(compressed, pa.binary()),
        }
    )


def _find_repeated_spans(copies: Counter, window: int) -> pa.RecordBatch:
    """Find spans of repeated windows by sorting on hash, then comparing the text of ties to rule out hash collisions."""
    segments = list(copies)
    words = Words.of(pa.array(segments, pa.large_binary()), VERBATIM)
    window_starts, segment_indices = words.gram_starts(window)
    is_repeated = (np.fromiter(copies.values(), np.int64) > 1)[segment_indices]

    hashes = hash_ngrams(words.hashes(), window_starts, window)
    order = np.argsort(hashes)
    tie_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    candidates = order[np.union1d(tie_indices, tie_indices + 1)]
    candidate_texts = pa.array(
        words.phrases(window_starts[candidates], window_starts[candidates] + window),
        pa.large_binary(),
    )
    ranks = np.asarray(pc.rank(candidate_texts, tiebreaker="dense"), np.int64)
    is_repeated[candidates] |= np.bincount(ranks)[ranks] > 1

    run_starts, run_ends = _find_true_runs(is_repeated, segment_indices)
    starts = (
        window_starts[run_starts] - words.firsts[segment_indices[run_starts]]
    ).astype(np.int32)
    ends = (starts + run_ends - run_starts + window - 1).astype(np.int32)
    digests, short_digests = _hash_segments(
        [segments[index] for index in segment_indices[run_starts].tolist()]
    )
    return pa.record_batch(
        {"digest": digests, "short_digest": short_digests, "start": starts, "end": ends}
    )


def _hash_segments(strands: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return each segment's 128-bit digest, and the first 64 bits of that digest as an integer."""
    digests = list(map(xxhash.xxh3_128_digest, strands))
    return (
        pa.array(digests, pa.binary()),
        np.frombuffer(b"".join(digests), np.int64)[::2].copy(),
    )


def _find_true_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values within a group."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1])
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words.of(texts, VERBATIM)
    row_indices, row_offsets = words.owners, words.firsts[list_parent_indices(spans)]
    start_counts, end_counts = (
        np.bincount(row_offsets + bounds, minlength=len(words) + 1)
        for bounds in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    run_starts, run_ends = _find_true_runs(~is_removed, row_indices)
    kept_passages = pa.array(words.phrases(run_starts, run_ends), pa.binary())
    kept_texts = pc.binary_join(
        to_lists(
            kept_passages, np.bincount(row_indices[run_starts], minlength=len(texts))
        ),
        b" ",
    )

    run_starts, run_ends = _find_true_runs(is_removed, row_indices)
    row_offsets = words.firsts[row_indices[run_starts]]
    merged_spans = pa.StructArray.from_arrays(
        [run_starts - row_offsets, run_ends - row_offsets], ["start", "end"]
    )
    return {
        "kept_text": kept_texts.view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(row_indices[is_removed], minlength=len(texts)),
        "removed_spans": to_lists(
            merged_spans, np.bincount(row_indices[run_starts], minlength=len(texts))
        ),
    }
