"""Suffix array construction for one shard of texts, and its LCP array from the Burrows-Wheeler transform (BWT).

The LCP algorithm follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), with each breadth-first level vectorized.
"""

import numpy as np

from levybook.llm.batches import Ragged, changes, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
MAX_SYMBOLS = (1 << POSITION_BITS) - 257
POSITION_MASK = (1 << POSITION_BITS) - 1


def concat_with_sentinels(texts: Ragged) -> np.ndarray:
    """Concatenate texts into one symbol array, ending each with a unique sentinel so no match spans two texts."""
    num_texts = len(texts.offsets) - 1
    if len(texts.values) + num_texts > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    return np.insert(
        texts.values.astype(np.int64) + num_texts,
        texts.offsets[1:],
        np.arange(num_texts),
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    # The first sort compares as many symbols as fit in a key.
    symbol_bits = int(symbols.max()).bit_length() or 1
    depth = 2 * POSITION_BITS // symbol_bits
    keys = 0
    padded = np.pad(symbols, (0, 2 * POSITION_BITS))
    for offset in range(depth):
        keys = keys << symbol_bits | padded[offset : offset + len(symbols)]
    tied_rows = positions = suffix_array.copy()
    while len(positions):
        keys <<= POSITION_BITS
        keys |= positions
        keys.sort()
        suffix_array[tied_rows] = positions = keys & POSITION_MASK
        is_group_start = changes(keys >> POSITION_BITS)
        rank[positions] = ranks = np.maximum.accumulate(tied_rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        tied_rows = tied_rows[tied]
        positions = positions[tied]
        keys = ranks[tied] << POSITION_BITS | rank[positions + depth]
        depth = 2 * depth
    return suffix_array


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Suffixes that share a prefix of k symbols form an interval of rows. Extending the prefix backwards by each BWT
    symbol in those rows gives the intervals for k + 1 symbols. The row just after such an interval has an LCP of
    exactly k, unless a shorter prefix already set its value, in which case the interval is pruned. Values are
    therefore assigned in increasing order, and rows that are never reached keep `max_lcp`.
    """
    size = len(bwt)
    keys = np.sort(bwt << POSITION_BITS | np.arange(size))
    by_symbol = (keys & POSITION_MASK).astype(np.int32)
    is_symbol_start = changes(keys >> POSITION_BITS)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.where(is_symbol_start, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_symbol_start, -1), size, np.roll(by_symbol, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A symbol's first and last row bound its extension. Extensions are disjoint, so sorted bounds stay paired.
        starts = np.sort(
            lf_mapping.take(
                rows.compress(prev_occurrence.take(rows) < np.repeat(starts, widths))
            )
        )
        ends = (
            np.sort(
                lf_mapping.take(
                    rows.compress(next_occurrence.take(rows) >= np.repeat(ends, widths))
                )
            )
            + 1
        )
        unvisited = np.flatnonzero(lcp.take(ends) == max_lcp)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def find_first_occurrences(
    texts: Ragged, length: int, priorities: np.ndarray
) -> np.ndarray:
    """Return the sorted byte offsets of the first occurrence of each distinct substring of `length` bytes.

    Occurrences are ranked by their text's priority plus their position within that text, lowest first.
    """
    symbols = concat_with_sentinels(texts)
    suffix_array = build_suffix_array(symbols)
    lcp = build_bounded_lcp_array(symbols[suffix_array - 1], length)
    text_ids = np.repeat(np.arange(len(priorities)), texts.lengths + 1)[suffix_array]
    positions = suffix_array - text_ids
    in_bounds = positions + length <= texts.offsets[1:][text_ids]
    positions = positions[in_bounds]
    text_ids = text_ids[in_bounds]
    is_group_start = lcp[in_bounds] < length
    ranks = (priorities - texts.offsets[:-1])[text_ids] + positions
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))
    return np.sort(positions[ranks == min_ranks[np.cumsum(is_group_start) - 1]])
