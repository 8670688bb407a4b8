"""Suffix array construction for a shard of word ids, and vectorized search for many query suffixes."""

from __future__ import annotations

import numpy as np

from hexgrowth.llm.arrays import size_bounded_ranges, concat_ranges

_OCCURRENCES_PER_BATCH = 2**20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols must be non-negative.

    Uses prefix doubling. The first pass packs as many symbols as fit into one integer sort key. Each later pass
    doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    n_symbols = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = 63 // bits_per_symbol
    keys = np.zeros(n_symbols, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: max(n_symbols - offset, 0)] |= symbols[offset:] + 1
    suffix_order = np.arange(n_symbols)
    tied = np.arange(n_symbols)
    rank = np.zeros(n_symbols + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffix_order[tied[key_order]]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied + 1, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = (
            rank[suffixes] * (n_symbols + 1)
            + rank[np.minimum(suffixes + prefix_length, n_symbols)]
        )
        prefix_length *= 2
    return suffix_order


def maximal_matches(
    shard: np.ndarray, query: np.ndarray, min_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find all maximal exact matches and return their shard start positions, query start positions and lengths.

    ``min_lengths`` gives the minimum match length at each query position and must be constant within a query
    text. Every text in either sequence must end with a separator that does not occur in the other sequence.
    """
    suffix_order = suffix_array(shard)
    suffixes, low, high = _find_suffix_ranges(shard, suffix_order, query, min_lengths)
    first_windows = [np.empty((2, 0), np.int64)]
    last_windows = [np.empty((2, 0), np.int64)]
    for start, end in size_bounded_ranges(high - low, _OCCURRENCES_PER_BATCH):
        counts = high[start:end] - low[start:end]
        shard_pos = suffix_order[concat_ranges(low[start:end], counts)]
        query_pos = np.repeat(suffixes[start:end], counts)
        windows, length = (
            np.stack([query_pos, shard_pos - query_pos]),
            min_lengths[query_pos],
        )
        first_windows.append(windows[:, shard[shard_pos - 1] != query[query_pos - 1]])
        last_windows.append(
            windows[:, shard[shard_pos + length] != query[query_pos + length]]
        )
    # At a given offset between the sequences, first and last windows of matches alternate, so sorting pairs them up.
    (first, offset), (last, _) = (
        windows[:, np.lexsort(windows)]
        for windows in (np.hstack(first_windows), np.hstack(last_windows))
    )
    return first + offset, first, last - first + min_lengths[first]


def _find_suffix_ranges(
    shard: np.ndarray,
    suffix_order: np.ndarray,
    query: np.ndarray,
    min_lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return query suffixes whose first ``min_lengths`` symbols occur in the shard, with their suffix array ranges."""
    low = np.zeros(len(query), np.int64)
    high = np.full(len(query), len(suffix_order))
    active = np.arange(len(query))
    for depth in range(int(min_lengths.max(initial=0))):
        active = active[(low[active] < high[active]) & (depth < min_lengths[active])]
        targets = query[active + depth]
        low[active] = _lower_bound(
            shard[depth:], suffix_order, targets, low[active], high[active]
        )
        high[active] = _lower_bound(
            shard[depth:], suffix_order, targets + 1, low[active], high[active]
        )
    matched = np.flatnonzero(low < high)
    return matched, low[matched], high[matched]


def _lower_bound(
    symbols: np.ndarray,
    suffix_order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
):
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = symbols[suffix_order[mid]] < targets[active]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]
    return low
