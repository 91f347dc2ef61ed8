"""Vectorized word tokenization and 64-bit hashing of words, word windows and byte windows for a batch of texts."""

from typing import NamedTuple

import numpy as np

from levybook.llm.batches import Ragged, lengths_to_offsets, concat_ranges

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class WordBoundaries(NamedTuple):
    """Start and end byte offsets of each word in a batch. The words of text i begin at index `offsets[i]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_A
    values ^= values >> 27
    values *= MIX_B
    values ^= values >> 31
    return values


def find_words(texts: Ragged) -> WordBoundaries:
    """Return the boundaries of the WORD_PATTERN matches in each text."""
    in_word = (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordBoundaries(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_words(texts: Ragged) -> Ragged:
    """Return the word hashes of each text."""
    words = find_words(texts)
    chunk_counts = (words.ends - words.starts + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    positions = np.repeat(words.starts, chunk_counts) + chunk_offsets
    chunk_sizes = np.minimum(np.repeat(words.ends, chunk_counts) - positions, 8)
    values = _read_uint64_windows(texts.values)[positions] << (
        64 - 8 * chunk_sizes
    ).view(np.uint64)
    values += GOLDEN * (chunk_offsets + chunk_sizes).view(np.uint64)
    return Ragged(
        np.add.reduceat(mix(values), lengths_to_offsets(chunk_counts)[:-1]),
        words.offsets,
    )


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of `length` words at each start index. Different seeds give independent hashes."""
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(
        mix(GOLDEN * (np.arange(1, length + 1, dtype=np.uint64) + (seed << 32))) | 1
    ):
        total += word_hashes[offset:].take(starts) * multiplier
    return mix(total)


def hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` bytes."""
    span = min(length, 8)
    hashes = _read_uint64_windows(data)[: len(data) - span + 1] << (64 - 8 * span)
    while span < length:
        step = min(span, length - span)
        hashes = mix(hashes[:-step] + GOLDEN) + hashes[step:]
        span = span + step
    return mix(hashes + GOLDEN)


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` hashes, comparing the upper 32 bits.

    Identical windows select the same element regardless of position, and adjacent windows usually share a minimizer.
    """
    minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & LOW_32_BITS_MASK).view(np.int64)


def _read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
