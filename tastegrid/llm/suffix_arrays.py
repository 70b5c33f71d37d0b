"""Task-local suffix array construction, binary search and match extension over a shard's tokens."""

import numpy as np

# Token id for the end of a text and for every out-of-vocabulary word. It is never part of a match.
SEPARATOR = 0
_OTHER_SEPARATOR = np.iinfo(np.int32).max


def build_suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the non-separator positions, sorted by the first `depth` tokens of their suffixes.

    `tokens` must end with `depth` separators. Each pass packs as many additional tokens as fit into one integer sort
    key and sorts only the suffixes that are still tied.
    """
    suffixes = np.flatnonzero(tokens != SEPARATOR)
    token_bits = max(1, int(tokens.max(initial=0)).bit_length())
    tied_indices = np.arange(len(suffixes))
    keys = np.zeros(len(suffixes), np.int64)
    sorted_depth = 0
    while sorted_depth < depth and len(tied_indices):
        positions = suffixes[tied_indices]
        n_tokens = min(
            (63 - int(keys[-1]).bit_length()) // token_bits, depth - sorted_depth
        )
        for offset in range(sorted_depth, sorted_depth + n_tokens):
            keys = keys << token_bits | tokens[offset:][positions]
        order = np.argsort(keys)
        suffixes[tied_indices], sorted_depth = positions[order], sorted_depth + n_tokens
        is_group_start = np.append(np.diff(keys[order], prepend=-1) != 0, True)
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[is_tied]
        keys = np.cumsum(is_group_start[:-1][is_tied])
    return suffixes


def bisect(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array range for the first index whose token is at least its `wanted` value."""
    while len(active := np.flatnonzero(lows < highs)):
        mids = (lows[active] + highs[active]) >> 1
        is_below = tokens[suffixes[mids]] < wanted[active]
        lows[active[is_below]], highs[active[~is_below]] = (
            mids[is_below] + 1,
            mids[~is_below],
        )
    return lows


def find_maximal_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the runs not contained in an earlier run. Runs must be sorted by start, then longest first."""
    return np.diff(np.maximum.accumulate(starts + lengths), prepend=-1) > 0


def find_longest_matches(
    query_tokens: np.ndarray,
    query_starts: np.ndarray,
    ref_tokens: np.ndarray,
    ref_starts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query start, length and first reference position of each maximal match between two token arrays.

    The input starts must list all shared runs of `window` tokens. They are never compared pairwise: a query suffix has
    its longest common prefix (LCP) with one of the two reference suffixes adjacent to it in sort order.
    """
    query_positions, query = _extract_window_tokens(
        query_tokens, query_starts, window, SEPARATOR
    )
    ref_positions, ref = _extract_window_tokens(
        ref_tokens, ref_starts, window, _OTHER_SEPARATOR
    )
    query_suffixes = np.searchsorted(query_positions, np.sort(query_starts))
    ref_suffixes = len(query) + np.searchsorted(ref_positions, ref_starts)
    ranks = _prefix_doubling_ranks(np.append(query, ref), query_suffixes, ref_suffixes)
    ref_suffixes = ref_suffixes[np.argsort(ranks[-1][ref_suffixes])]

    insertion_points = np.searchsorted(
        ranks[-1][ref_suffixes], ranks[-1][query_suffixes]
    )
    neighbors = np.clip(
        [insertion_points - 1, insertion_points], 0, len(ref_suffixes) - 1
    )
    lcp = _common_prefix_lengths(ranks, query_suffixes, ref_suffixes[neighbors])
    is_maximal = find_maximal_runs(query_suffixes, lcp.max(axis=0))
    query_suffixes = query_suffixes[is_maximal]
    lengths = lcp.max(axis=0)[is_maximal]
    best_neighbors = np.choose(lcp.argmax(axis=0), neighbors)[is_maximal]

    # Reference suffixes with the same LCP length form a contiguous range around the best match.
    bounds = np.stack([best_neighbors, best_neighbors])
    for bit in reversed(range(len(ref_suffixes).bit_length())):
        expanded_bounds = np.clip(
            bounds + [[-1 << bit], [1 << bit]], 0, len(ref_suffixes) - 1
        )
        bounds = np.where(
            _common_prefix_lengths(ranks, query_suffixes, ref_suffixes[expanded_bounds])
            == lengths,
            expanded_bounds,
            bounds,
        )
    ranges, range_indices = np.unique(bounds.T, axis=0, return_inverse=True)
    first_occurrences = np.array(
        [ref_suffixes[low : high + 1].min() for low, high in ranges], np.int64
    )
    return (
        query_positions[query_suffixes],
        lengths,
        ref_positions[first_occurrences[range_indices.ravel()] - len(query)],
    )


def _extract_window_tokens(
    tokens: np.ndarray, starts: np.ndarray, window: int, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and tokens covered by the windows, with a `separator` after each contiguous range."""
    is_covered = np.zeros(len(tokens), dtype=bool)
    for offset in range(window):
        is_covered[starts + offset] = True
    positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    return positions, np.where(is_covered[positions], tokens[positions], separator)


def _prefix_doubling_ranks(
    tokens: np.ndarray, query_suffixes: np.ndarray, ref_suffixes: np.ndarray
) -> list[np.ndarray]:
    """Rank all suffixes by their first 1, 2, 4, ... tokens until no query suffix ties with a reference suffix."""
    ranks = [tokens]
    while np.isin(ranks[-1][query_suffixes], ranks[-1][ref_suffixes]).any():
        rank_pairs = ranks[-1].astype(np.int64) << 32 | np.roll(
            ranks[-1], -1 << len(ranks) - 1
        )
        ranks.append(np.unique_inverse(rank_pairs).inverse_indices.astype(np.int32))
    return ranks


def _common_prefix_lengths(
    ranks: list[np.ndarray], query_suffixes: np.ndarray, ref_suffixes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each query suffix with each suffix in its column of `ref_suffixes`."""
    lengths = np.zeros_like(ref_suffixes)
    for level in reversed(range(len(ranks) - 1)):
        lengths[
            ranks[level][query_suffixes + lengths]
            == ranks[level][ref_suffixes + lengths]
        ] += (1 << level)
    return lengths
