"""Detect benchmark contamination in a training corpus with suffix arrays (Manber and Myers 1993; Lee et al. 2022).

Each task splits its corpus partition into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then looked up by binary search, and the hits are extended to the longest exact matches. The corpus is
never shuffled: the benchmark is sent to the executors in blocks of bounded size.

Thousands of items may share one instruction, and a text may repeat it thousands of times. Their cross product is never
materialized: a text has at most one match per word and lists each item once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrays import (
    list_parent_indices,
    lookup_indices,
    concat_ranges,
    run_starts,
    to_lists,
)
from tastegrid.llm.rows import apply_chunked_udf, slice_by_size, with_struct_fields
from tastegrid.llm.suffix_arrays import (
    SEPARATOR,
    bisect,
    find_longest_matches,
    find_maximal_runs,
    build_suffix_array,
)
from tastegrid.llm.words import ALPHANUMERIC, Words
from tastegrid.operators.sizing import hash_partition_id
from tastegrid.sources.workspace import RollingCheckpointer

SHARD_BYTES = 4 << 20
# A benchmark with more text than this is searched in several passes.
BLOCK_BYTES = 8 << 20
# Batch size, in (text, item) pairs, for collecting the matched items.
PAIRS_PER_STEP = 1 << 20
_MATCH_SCHEMA = "struct<start: int, length: int, item_id: string, item_start: int>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add `matches`, `n_words`, `n_hit` (matched word count) and `item_ids` (distinct sorted strings) to every row.

    A document overlaps an item (`item_id`, `text`) if it contains at least `window` consecutive words of the item, or
    all of a shorter item. `item_ids` lists all such items. `matches` holds the overlaps not contained in a longer one.
    Each has its `start` and `length` in the document, and the `item_id` and `item_start` of its first occurrence in the
    benchmark, ordered by id as a string. Positions are 0-based word offsets. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased.

    Null and empty texts have no words in either input. Duplicate items count once; an item with a null id produces
    matches, sorts last and is omitted from `item_ids`. Duplicate rows get the same result. Null ids and other columns
    pass through. An empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    schema = f"matches array<{_MATCH_SCHEMA}>, found_ids array<string>, n_words bigint"

    def search_block(rows: DataFrame, block: _Block) -> DataFrame:
        rows = with_struct_fields(
            rows, _apply_per_shard(block.search, schema, "original.text", "matches")
        )
        return rows.withColumn("item_ids", F.array_union("item_ids", "found_ids")).drop(
            "found_ids"
        )

    empty_array_exprs = [
        f"cast(array() as array<{_MATCH_SCHEMA}>) as matches",
        "cast(array() as array<string>) as item_ids",
    ]
    nested_df = docs.drop("matches", "n_words", "n_hit", "item_ids").selectExpr(
        "struct(*) as original", *empty_array_exprs
    )
    n_hit = _count_covered_words(F.col("matches"))
    item_ids = F.sort_array(F.array_compact("item_ids"))
    result_df = _apply_per_block(nested_df, benchmark, window, search_block)
    return result_df.select(
        "original.*",
        "matches",
        "n_words",
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_overlaps` would match, without computing match details. The schema is unchanged."""

    def filter_clean_rows(rows: DataFrame, block: _Block) -> DataFrame:
        flagged_df = with_struct_fields(
            rows, _apply_per_shard(block.judge, "is_clean boolean", "original.text")
        )
        return flagged_df.filter("is_clean").select("original")

    return _apply_per_block(
        docs.selectExpr("struct(*) as original"), benchmark, window, filter_clean_rows
    ).select("original.*")


def _apply_per_block(
    rows: DataFrame,
    benchmark: DataFrame,
    window: int,
    apply_block: Callable[[DataFrame, "_Block"], DataFrame],
) -> DataFrame:
    """Run one pass per benchmark block, checkpointing between passes so that no task holds several blocks."""
    if window < 1:
        raise ValueError("a window has at least one word")
    checkpointer = RollingCheckpointer()
    for block_id, block in enumerate(_iter_benchmark_blocks(benchmark, window)):
        rows = apply_block(checkpointer.store(rows) if block_id else rows, block)
    return rows


def _apply_per_shard(func: Callable[..., dict], schema: str, *columns: str) -> Column:
    return apply_chunked_udf(
        func, schema, *columns, chunk_bytes=SHARD_BYTES, chunk_rows=None
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of the matches, which must be sorted by start."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        n_new = max_end - F.greatest(acc["reach"], match["start"])
        return F.struct((acc["n"] + n_new).alias("n"), max_end.alias("reach"))

    return F.aggregate(matches, F.expr("struct(0L as n, 0 as reach)"), merge_match)["n"]


def _iter_benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator["_Block"]:
    items_df = benchmark.selectExpr("string(item_id) as item_id", "text")
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(n_bytes / BLOCK_BYTES))
    for block_id in range(n_blocks):
        block_items = (
            items_df.filter(hash_partition_id(n_blocks, "item_id", "text") == block_id)
            .filter("text != ''")
            .distinct()
            .toArrow()
        )
        block_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        yield _Block.of(
            block_items["item_id"].combine_chunks(),
            block_items["text"].combine_chunks(),
            window,
        )


@dataclass(frozen=True)
class _Tokens:
    """Texts encoded as a flat array of token ids. Text `t` starts at `firsts[t]` and is surrounded by separators."""

    values: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array, padding: int) -> "_Tokens":
        offsets = words.firsts + np.arange(1, len(words.firsts) + 1)
        token_ids = np.full(offsets[-1] + padding, SEPARATOR, np.int32)
        token_ids[np.arange(len(words)) + words.owners + 1] = (
            lookup_indices(words.strings(), vocabulary) + 1
        )
        return cls(token_ids, offsets)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in the flat array to a text index and an offset within that text."""
        text_indices = np.searchsorted(self.firsts, positions, "right") - 1
        return text_indices, positions - self.firsts[text_indices]


@dataclass(frozen=True)
class _SharedWindows:
    """The distinct windows (word n-grams) that occur in both a shard and a block, with 0-based ids.

    Window `windows[i]` occurs at shard position `places[i]`, and probe `probes[j]` starts with window `probe_windows[j]`.
    Probes are sorted by window id, then by position in the block.
    """

    shard: _Tokens
    places: np.ndarray
    windows: np.ndarray
    probes: np.ndarray
    probe_windows: np.ndarray


@dataclass(frozen=True)
class _Block:
    """A tokenized benchmark block. The suffix at `probes[i]` needs a common prefix of `lengths[i]` words to match."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: _Tokens
    probes: np.ndarray
    lengths: np.ndarray
    window: int

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> "_Block":
        words = Words.of(texts, ALPHANUMERIC)
        vocabulary = pc.unique(words.strings())
        item_tokens = _Tokens.of(words, vocabulary, window)
        lengths = np.minimum(words.counts, window)
        n_probes = words.counts - np.maximum(lengths - 1, 0)
        probes = concat_ranges(item_tokens.firsts[:-1], n_probes)
        return cls(
            item_ids,
            vocabulary,
            item_tokens,
            probes,
            np.repeat(lengths, n_probes),
            window,
        )

    def search(self, texts: pa.Array, previous_matches: pa.Array) -> dict:
        """Return `matches` (merged with those of previous blocks), `found_ids` and `n_words` for each text in a shard."""
        hits = self._hits(texts)
        text_indices, item_indices = _find_text_item_pairs(
            (hits.shard.locate(hits.places)[0], hits.windows),
            (hits.probe_windows, self.items.locate(self.probes[hits.probes])[0]),
        )
        return {
            "matches": self._matches(hits, previous_matches),
            "found_ids": to_lists(
                self.item_ids.take(item_indices),
                np.bincount(text_indices, minlength=len(texts)),
            ),
            "n_words": np.diff(hits.shard.firsts) - 1,
        }

    def judge(self, texts: pa.Array) -> dict:
        """Return an `is_clean` flag for each text in a shard, true if it has no match in this block."""
        hits = self._hits(texts)
        return {
            "is_clean": np.bincount(
                hits.shard.locate(hits.places)[0], minlength=len(texts)
            )
            == 0
        }

    def _hits(self, texts: pa.Array) -> _SharedWindows:
        """Find the shared windows. Probes with equal windows match the same suffix array range, so it is read once."""
        shard = _Tokens.of(Words.of(texts, ALPHANUMERIC), self.vocabulary, self.window)
        suffix_array = build_suffix_array(shard.values, self.window)
        lows, counts = self._intervals(shard.values, suffix_array)
        window_keys = lows * (self.window + 1) + self.lengths
        matched_probes = np.flatnonzero(counts)
        matched_probes = matched_probes[
            np.argsort(window_keys[matched_probes], kind="stable")
        ]
        _, first_indices, probe_windows = np.unique(
            window_keys[matched_probes], return_index=True, return_inverse=True
        )
        lows = lows[matched_probes[first_indices]]
        counts = counts[matched_probes[first_indices]]
        window_ids = np.repeat(np.arange(len(first_indices)), counts)
        return _SharedWindows(
            shard,
            suffix_array[concat_ranges(lows, counts)],
            window_ids,
            matched_probes,
            probe_windows,
        )

    def _intervals(
        self, shard: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each probe's suffix array range, narrowed by binary search word by word."""
        lows = np.zeros(len(self.probes), np.int64)
        highs = np.full(len(self.probes), len(suffix_array))
        for depth in range(self.window):
            active = np.flatnonzero((lows < highs) & (self.lengths > depth))
            target_tokens = self.items.values[self.probes[active] + depth]
            lows[active] = bisect(
                shard[depth:], suffix_array, lows[active], highs[active], target_tokens
            )
            highs[active] = bisect(
                shard[depth:],
                suffix_array,
                lows[active],
                highs[active],
                target_tokens + 1,
            )
        return lows, highs - lows

    def _matches(self, hits: _SharedWindows, previous_matches: pa.Array) -> pa.Array:
        """Return each text's maximal matches among its previous matches, short-item hits and extended window hits."""
        probes = self.probes[hits.probes][self.lengths[hits.probes] == self.window]
        first_probes = hits.probes[run_starts(hits.probe_windows)][hits.windows]
        seed_matches = np.stack(
            [hits.places, self.lengths[first_probes], self.probes[first_probes]]
        )
        is_short = seed_matches[1] < self.window
        extended_matches = find_longest_matches(
            hits.shard.values,
            hits.places[~is_short],
            self.items.values,
            probes,
            self.window,
        )
        shard_positions, lengths, block_positions = np.hstack(
            [seed_matches[:, is_short], extended_matches]
        )

        (text_indices, starts), (item_indices, item_starts) = hits.shard.locate(
            shard_positions
        ), self.items.locate(block_positions)
        previous = pa.Table.from_struct_array(previous_matches.flatten())
        current = pa.table(
            [starts, lengths, self.item_ids.take(item_indices), item_starts],
            previous.column_names,
        ).cast(previous.schema)
        merged = pa.concat_tables([previous, current]).append_column(
            "owner",
            pa.array(np.append(list_parent_indices(previous_matches), text_indices)),
        )
        sort_keys = ("owner", "start", "length", "item_id", "item_start")
        merged = merged.sort_by(
            [
                (name, "descending" if name == "length" else "ascending")
                for name in sort_keys
            ]
        )
        text_indices, starts, lengths = (
            np.asarray(merged[name], np.int64) for name in sort_keys[:3]
        )
        is_maximal = find_maximal_runs(text_indices << 32 | starts, lengths)
        fields = [
            column.combine_chunks()
            for column in merged.drop_columns("owner").filter(is_maximal).columns
        ]
        counts = np.bincount(text_indices[is_maximal], minlength=len(previous_matches))
        return to_lists(
            pa.StructArray.from_arrays(fields, previous.column_names), counts
        )


def _find_text_item_pairs(
    text_window_pairs: tuple[np.ndarray, np.ndarray],
    window_item_pairs: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, item) pairs that share a window.

    Windows that occur in the same set of items, such as those of a template, are deduplicated to one canonical window.
    """
    window_ids, item_indices = _distinct_pairs(*window_item_pairs)
    starts = run_starts(window_ids)
    item_counts = np.bincount(window_ids)
    window_by_item_set = {}
    item_set_keys = (
        item_indices[start : start + count].tobytes()
        for start, count in zip(starts, item_counts)
    )
    canonical_ids = np.array(
        [
            window_by_item_set.setdefault(key, window)
            for window, key in enumerate(item_set_keys)
        ],
        np.int64,
    )
    text_indices, window_ids = _distinct_pairs(
        text_window_pairs[0], canonical_ids[text_window_pairs[1]]
    )

    completed = []
    pending = np.empty((2, 0), np.int64)
    for batch in slice_by_size(item_counts[window_ids], PAIRS_PER_STEP):
        batch_ids = window_ids[batch]
        batch_pairs = np.stack(
            [
                np.repeat(text_indices[batch], item_counts[batch_ids]),
                item_indices[concat_ranges(starts[batch_ids], item_counts[batch_ids])],
            ]
        )
        pairs = np.stack(_distinct_pairs(*np.hstack([pending, batch_pairs])))
        # Carry over the last text's pairs, since the next batch may contain duplicates of them.
        is_pending = pairs[0] == pairs[0, -1]
        completed.append(pairs[:, ~is_pending])
        pending = pairs[:, is_pending]
    return tuple(np.hstack([*completed, pending]))


def _distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(firsts << 32 | seconds)
    return np.divmod(packed[run_starts(packed)], 1 << 32)
