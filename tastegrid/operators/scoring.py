"""Task-local top-k search: find the catalog entries with the highest dot product for a batch of queries.

An entry's score exceeds the catalog centroid's by at most its distance from the centroid times the query's norm.
Entries are therefore scored in descending order of distance, and a query terminates early once no remaining entry can
enter its top k. This is the norm bound of Teflioudi et al. ("LEMP", 2015), computed in a whitened `Frame` so that it
also prunes vectors with similar norms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.arrays import (
    list_parent_indices,
    positions_in_runs,
    lookup_indices,
    concat_ranges,
    run_starts,
    to_lists,
    to_matrix,
)

# Batch sizes that keep the working set in the CPU cache.
_TOP_K_SLOTS_PER_BATCH = 3072
_SCORES_PER_STEP = 1 << 18
# In approximate search the stopping point affects the results, so it must not depend on other queries in the batch.
_ENTRIES_PER_APPROX_STEP = 128
# Conservative bound on the floating-point error of a dot product, relative to the vector norms.
ROUNDING_MARGIN = 1e-12
# Minimum variance per frame axis, as a fraction of the largest. Keeps floating-point error within ROUNDING_MARGIN.
_MIN_VARIANCE = 1e-3
# One top-k slot. `id_no` is the sort position of the entry's id, so the smaller value wins ties.
_MATCH_DTYPE = np.dtype([("id_no", np.int64), ("score", np.float64)])
_EMPTY_SLOT_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TopK:
    """Settings for selecting the top `k` entries by score, rounded to `decimals` if given; ties go to the smaller id.

    A nonzero `slack` makes the search approximate: it stops once no remaining entry can exceed the k-th score by more
    than that fraction.
    """

    k: int
    rank: int
    decimals: int | None = None
    slack: float = 0.0

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"a list needs at least one place, not {self.k}")

    @property
    def tolerance(self) -> float:
        """Upper bound on how far a score can fall below the k-th score and still tie with it after rounding."""
        return 0.0 if self.decimals is None else 2 * 10.0**-self.decimals


@dataclass(frozen=True)
class Frame:
    """Coordinate system in which scores are bounded by `center_score + query_norm * entry_norm`.

    The bound holds for any `center`, orthonormal `axes` and positive `spreads`; they only affect how tight it is.
    """

    center: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def plain(cls, rank: int) -> "Frame":
        """Return the identity frame, which leaves vectors unchanged."""
        return cls(np.zeros(rank), np.eye(rank), np.ones(rank))

    @classmethod
    def around(cls, count: float, total: np.ndarray, gram: np.ndarray) -> "Frame":
        """Build a whitening frame for `count` vectors from their sum and Gram matrix (the sum of v v')."""
        if not count or not np.isfinite(gram).all():
            return cls.plain(len(total))
        center = total / count
        variances, axes = np.linalg.eigh(gram / count - np.outer(center, center))
        if variances[-1] <= 0:
            return cls.plain(len(total))
        return cls(
            center, axes, np.sqrt(np.maximum(variances / variances[-1], _MIN_VARIANCE))
        )

    def lengths(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's distance from the center, measured in this frame."""
        return np.linalg.norm(
            (entries - self.center) @ (self.axes / self.spreads), axis=1
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's center score, its norm in this frame, and the center score's rounding error bound."""
        error_bound = (
            ROUNDING_MARGIN
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(self.center)
        )
        return (
            queries @ self.center,
            np.linalg.norm(queries @ (self.axes * self.spreads), axis=1),
            error_bound,
        )


class Shard:
    """Searchable catalog entries (`id`, `features`), indexed by descending distance from the frame's center.

    Either the entries or the queries may have an `excluded` column listing keys of the other table they must not match.
    """

    def __init__(self, entries: pa.Table, top_k: TopK):
        entries = entries.sort_by("id")
        vectors = to_matrix(entries["features"], top_k.rank)
        # Slack is a fraction of a bound measured from the origin, so approximate search uses the identity frame.
        moments = len(vectors), vectors.sum(axis=0), vectors.T @ vectors
        self._frame = Frame.plain(top_k.rank) if top_k.slack else Frame.around(*moments)
        norms = self._frame.lengths(vectors)
        self._top = top_k
        self._ids = entries["id"].combine_chunks()
        self._id_no = np.argsort(-norms, kind="stable")
        self._entries = entries.drop_columns("features").take(self._id_no)
        self._vectors, self._lengths = vectors[self._id_no], norms[self._id_no]
        is_new = np.ones(len(vectors), dtype=bool)
        is_new[1:] = (self._lengths[1:] != self._lengths[:-1]) | (
            self._vectors[1:] != self._vectors[:-1]
        ).any(axis=1)
        # Number of duplicate vectors with smaller ids immediately preceding each entry.
        self._copy_no = positions_in_runs(np.cumsum(is_new))

    def answer(self, queries: pa.Table) -> pa.Table:
        """Return the top-k `matches` per `query`, omitting entries ranked below its optional `bar` score threshold."""
        vectors = to_matrix(queries["features"], self._top.rank)
        results = np.full(
            (len(vectors), self._top.k),
            np.array((_EMPTY_SLOT_ID, -np.inf), _MATCH_DTYPE),
        )
        if "bar" in queries.column_names:
            results["score"] = np.asarray(queries["bar"])[:, None]
        excl_query, excl_entry = self._exclusions(queries)
        candidates = self._contenders(excl_query, excl_entry)
        by_id = np.empty_like(self._id_no)
        by_id[self._id_no] = np.arange(len(by_id))
        batch_size = max(1, _TOP_K_SLOTS_PER_BATCH // self._top.k)
        for start in range(0, len(vectors), batch_size):
            batch = slice(start, start + batch_size)
            excl_slice = slice(*np.searchsorted(excl_query, [batch.start, batch.stop]))
            batch_args = (
                results[batch],
                vectors[batch],
                excl_query[excl_slice] - start,
                excl_entry[excl_slice],
            )
            self._fill_indifferent(by_id, *batch_args)
            self._fill(candidates, *batch_args)

        is_filled = results["id_no"] != _EMPTY_SLOT_ID
        columns = [
            self._ids.take(results["id_no"][is_filled]),
            results["score"][is_filled],
        ]
        matches = to_lists(
            pa.StructArray.from_arrays(columns, ["id", "score"]), is_filled.sum(axis=1)
        )
        return pa.table({"query": queries["query"], "matches": matches})

    def _exclusions(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the excluded pairs as (query indices, entry indices), sorted by query index."""
        if "excluded" in queries.column_names:
            return _lookup_key_positions(queries["excluded"], self._entries["id"])
        if "excluded" in self._entries.column_names:
            entry_idx, query_idx = _lookup_key_positions(
                self._entries["excluded"], queries["query"]
            )
            order = np.argsort(query_idx)
            return query_idx[order], entry_idx[order]
        return np.empty(0, int), np.empty(0, int)

    def _contenders(self, excl_query: np.ndarray, excl_entry: np.ndarray) -> np.ndarray:
        """Return candidate entry indices, pruning those that lose a tie to `k` duplicates even after exclusions."""
        if self._top.slack:
            return np.arange(len(self._vectors))
        max_excluded = 1 + np.bincount(excl_query[self._copy_no[excl_entry] > 0]).max(
            initial=0
        )
        return np.flatnonzero(self._copy_no < self._top.k + max_excluded)

    def _fill_indifferent(
        self,
        by_id: np.ndarray,
        out: np.ndarray,
        vectors: np.ndarray,
        excl_query: np.ndarray,
        excl_entry: np.ndarray,
    ) -> None:
        """Fill `out` for zero-vector queries with the smallest non-excluded ids, since all entries tie."""
        zero_idx = np.flatnonzero(~vectors.any(axis=1))
        n_needed = np.minimum(
            self._top.k + np.bincount(excl_query, minlength=len(vectors))[zero_idx],
            len(by_id),
        )
        query_idx = np.repeat(zero_idx, n_needed)
        entry_idx = by_id[concat_ranges(0, n_needed)]
        is_allowed = ~np.isin(
            query_idx * len(by_id) + entry_idx, excl_query * len(by_id) + excl_entry
        )
        self._admit(out, vectors, query_idx[is_allowed], entry_idx[is_allowed])

    def _fill(
        self,
        entries: np.ndarray,
        out: np.ndarray,
        vectors: np.ndarray,
        excl_query: np.ndarray,
        excl_entry: np.ndarray,
    ) -> None:
        """Fill `out` for nonzero queries, scoring one block of entries at a time against the queries still active."""
        top_k = self._top
        is_nonzero = vectors.any(axis=1)
        stop = 0
        center_scores, query_norms, error_bound = self._frame.bounds(vectors)
        excl_pos = np.searchsorted(entries, excl_entry)
        is_candidate = np.searchsorted(entries, excl_entry, side="right") > excl_pos
        excl_query = excl_query[is_candidate]
        excl_pos = excl_pos[is_candidate]
        while (start := stop) < len(entries):
            norm_bound = query_norms * self._lengths[entries[start]]
            margin = top_k.tolerance + error_bound + ROUNDING_MARGIN * norm_bound
            is_active = is_nonzero & (
                center_scores + norm_bound / (1 + top_k.slack) + margin
                >= out["score"][:, -1]
            )
            active_idx = np.flatnonzero(is_active)
            if not len(active_idx):
                return
            stop = start + max(
                (
                    _ENTRIES_PER_APPROX_STEP
                    if top_k.slack
                    else _SCORES_PER_STEP // len(active_idx)
                ),
                top_k.k,
            )
            raw_scores = (
                vectors[active_idx] @ self._vectors.take(entries[start:stop], axis=0).T
            )
            in_block = (excl_pos >= start) & (excl_pos < stop) & is_active[excl_query]
            raw_scores[
                np.searchsorted(active_idx, excl_query[in_block]),
                excl_pos[in_block] - start,
            ] = -np.inf

            threshold = out["score"][active_idx, -1]
            if start == 0 and raw_scores.shape[1] > top_k.k:
                threshold = np.maximum(
                    threshold, np.partition(raw_scores, -top_k.k, axis=1)[:, -top_k.k]
                )
            threshold = np.maximum(threshold - margin[active_idx], np.finfo(float).min)
            row, column = np.divmod(
                np.flatnonzero(raw_scores >= threshold[:, None]), raw_scores.shape[1]
            )
            self._admit(out, vectors, active_idx[row], entries[start + column])

    def _admit(
        self, out: np.ndarray, vectors: np.ndarray, query: np.ndarray, entry: np.ndarray
    ) -> None:
        """Merge candidate (`query`, `entry`) index pairs, sorted by query, into the top-k results in `out`."""
        candidates = np.empty(len(query), _MATCH_DTYPE)
        candidates["id_no"] = self._id_no[entry]
        # A matrix product may round identical vectors differently. Summing in a fixed order guarantees they tie.
        candidates["score"] = sum(
            (vectors.take(query, axis=0) * self._vectors.take(entry, axis=0)).T
        )

        k = self._top.k
        decimals = self._top.decimals
        affected = query[run_starts(query)]
        # Batches are small enough for query indices to fit in int16, which sorts fastest.
        slot_query = np.concatenate([np.repeat(affected, k), query]).astype(np.int16)
        slots = np.concatenate([out.take(affected, axis=0).ravel(), candidates])
        sort_scores = (
            slots["score"] if decimals is None else slots["score"].round(decimals)
        )
        order = np.lexsort((slots["id_no"], -sort_scores, slot_query))
        out[affected] = slots.take(
            order[run_starts(slot_query[order])[:, None] + np.arange(k)]
        )


def _lookup_key_positions(
    key_lists: pa.ChunkedArray, known_keys: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and the position in `known_keys` of each listed key, skipping unknown keys."""
    positions = lookup_indices(pc.list_flatten(key_lists), known_keys)
    return list_parent_indices(key_lists)[positions >= 0], positions[positions >= 0]
