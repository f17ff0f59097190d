"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) array construction for one shard.

See Nong, Zhang and Chan (2009) for SA-IS, and Kärkkäinen, Manzini and Puglisi (2009) for PLCP.
The induction scans process whole blocks of resolved entries so that NumPy can vectorize them.
"""

import numpy as np

from logloom.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    stable_argsort,
    sliding_uint64,
)

_UNRESOLVED = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes, in lexicographic suffix order."""
    if not len(data):
        return np.zeros(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    Only irreducible values require byte comparisons. The rest equal the previous value minus one.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )
    starts = np.flatnonzero(~np.append(False, is_reducible)[:size])

    words = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    suffix_pos = starts
    predecessor_pos = predecessors[starts].astype(np.int64)
    while len(starts):
        diff_bits = words[suffix_pos] ^ words[predecessor_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        step = np.minimum(equal_bytes, size - np.maximum(suffix_pos, predecessor_pos))
        match_ends[starts] = suffix_pos + step
        still_matching = step == 8
        starts = starts[still_matching]
        suffix_pos = suffix_pos[still_matching] + 8
        predecessor_pos = predecessor_pos[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string terminated by a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    substring_order = _induced_sort(
        symbols, is_s_type, lms_positions[stable_argsort(symbols[lms_positions])]
    )
    substring_order = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    all_unique = ranks.max() + 1 == len(ranks)
    return _induced_sort(
        symbols,
        is_s_type,
        substring_order if all_unique else lms_positions[_sort_suffixes(ranks)],
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols shares one type."""
    run_starts = find_run_starts(symbols)
    run_is_s_type = np.append(np.diff(symbols[run_starts]) > 0, True)
    return np.repeat(run_is_s_type, np.diff(run_starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the rank of each leftmost S-type (LMS) substring, in text order."""
    lms_index_by_position = np.empty(len(symbols), np.int32)
    lms_index_by_position[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_index_by_position[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_indices]

    is_new_rank = lengths[1:] != lengths[:-1]
    tied_indices = np.flatnonzero(~is_new_rank)
    tied_lengths = lengths[tied_indices]
    left, right = (
        symbols[expand_ranges(sorted_lms[tied_indices + offset], tied_lengths)]
        for offset in (0, 1)
    )
    is_new_rank[tied_indices] = np.logical_or.reduceat(
        left != right, lengths_to_offsets(tied_lengths)[:-1]
    )

    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = lengths_to_offsets(is_new_rank)
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from ``lms_positions``, then S-type suffixes from those."""
    l_type_ascending = _scan(symbols, ~is_s_type, lms_positions)
    is_inducible = np.append(is_s_type[:-1], False)
    s_type_descending = _scan(
        symbols.max() - symbols,
        is_inducible,
        l_type_ascending[is_inducible[l_type_ascending - 1]][::-1],
    )

    sub_bucket_sizes = np.bincount(2 * symbols + is_s_type)
    is_s_type_slot = np.repeat(
        np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes
    )
    order = np.empty(len(symbols), np.int32)
    order[~is_s_type_slot] = l_type_ascending
    order[is_s_type_slot] = np.append(s_type_descending, len(symbols) - 1)[::-1]
    return order


def _scan(
    buckets: np.ndarray, is_inducible: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the inducible suffixes by appending each to its bucket when its successor is scanned."""
    alphabet_size = buckets.max() + 1
    inducible_counts = np.bincount(buckets[is_inducible], minlength=alphabet_size)
    bucket_heads = lengths_to_offsets(
        inducible_counts + np.bincount(buckets[seeds], minlength=alphabet_size)
    )
    queue = np.full(bucket_heads[-1], _UNRESOLVED, np.int32)
    queue[np.arange(len(seeds)) + np.cumsum(inducible_counts)[buckets[seeds]]] = seeds
    is_induced = queue == _UNRESOLVED

    cursor, lookahead = 0, 64
    while cursor < len(queue):
        block = queue[cursor : cursor + lookahead]
        gap_index = block.argmin()
        block = block[:gap_index] if block[gap_index] == _UNRESOLVED else block
        cursor = cursor + len(block)
        lookahead = 4 * len(block) + 64

        induced = block - 1
        induced = induced[is_inducible[induced]]
        target_buckets = buckets[induced]
        order = stable_argsort(target_buckets)
        target_buckets = target_buckets[order]
        slots = (
            bucket_heads[target_buckets]
            + np.arange(len(target_buckets))
            - target_buckets.searchsorted(target_buckets)
        )
        queue[slots] = induced[order]
        bucket_heads[target_buckets] = slots + 1
    return queue[is_induced]
