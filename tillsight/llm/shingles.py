"""Word shingle sets, min-max hash signatures and exact Jaccard similarity.

Each shingle is represented by a 64-bit hash of its words.
"""

import math
from fractions import Fraction

import numpy as np

from tillsight.llm.arrays import (
    Ragged,
    index_ranges,
    is_space,
    splitmix64_mix,
    lengths_to_offsets,
    run_starts,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Permute and compare shingles in batches of this size to bound memory use on long texts.
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return the sorted, distinct shingles of ``size`` words for each UTF-8 text.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``size``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    words = _word_hashes(texts)
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)
    # Zero-pad each text so that a short text's shingle is complete and doesn't span the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    rolling_hashes = padded[: len(padded) - size + 1]
    for offset in range(1, size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )
    starts = words.offsets[:-1] + np.arange(len(words)) * (size - 1)
    shingles = Ragged(
        splitmix64_mix(rolling_hashes[index_ranges(starts, counts)]),
        lengths_to_offsets(counts),
    )
    return shingles.value_counts()[0]


def min_max_signatures(sets: Ragged, n_permutations: int) -> np.ndarray:
    """Return one signature per set: the minimum under each permutation, followed by the maxima.

    The probability that two signatures match at any given position equals the sets' Jaccard
    similarity. Keeping both the minimum and maximum gives two entries per permutation. They are
    negatively correlated, which lowers the variance (Ji, Li, Yan, Tian and Zhang, 2013).
    """
    seeds = splitmix64_mix(np.arange(1, n_permutations + 1, dtype=np.uint64))[:, None]
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    increments = (seeds >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(
        (len(sets), n_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    max_hashes = np.zeros_like(min_hashes)
    truncated_hashes = Ragged(sets.values.astype(np.uint32), sets.offsets)
    for shingles, row_min, row_max in zip(truncated_hashes, min_hashes, max_hashes):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
            permuted += increments
            np.minimum(row_min, permuted.min(axis=1), out=row_min)
            np.maximum(row_max, permuted.max(axis=1), out=row_max)
    return np.hstack([min_hashes, max_hashes])


def required_band_count(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the even LSH band count that caps false negatives at ``miss_rate`` at the threshold."""
    if threshold == 1:
        return 2
    return 2 * math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size)) / 2)


def band_keys(sets: Ragged, n_bands: int, band_size: int) -> np.ndarray:
    """Return one row of LSH bucket keys per set. Half the bands use minima and half use maxima."""
    signatures = min_max_signatures(sets, n_bands * band_size // 2)
    bands = signatures.reshape(len(sets), n_bands, band_size).astype(np.uint64)
    keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
    for offset in range(band_size):
        keys = splitmix64_mix(keys + bands[:, :, offset])
    return keys.view(np.int64)


def find_similar_pairs(
    sets: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs with Jaccard similarity of at least ``threshold``, using exact arithmetic."""
    order = np.argsort(sets.values)
    is_first = run_starts(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.row_numbers()[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, np.count_nonzero(is_first[is_shared]), _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sets.lengths[:, None] + sets.lengths - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )


def _word_hashes(texts: Ragged) -> Ragged:
    """Hash each word by summing position-dependent hashes of its 8-byte blocks."""
    starts, ends = texts.runs(~is_space(texts.values))
    data = np.append(texts.values, np.zeros(8, np.uint8))
    data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    uint64_view = np.ndarray(len(texts.values) + 1, "<u8", data, strides=(1,))

    n_blocks = (ends - starts + 7) // 8
    block_offsets = 8 * index_ranges(np.zeros_like(n_blocks), n_blocks)
    positions = np.repeat(starts, n_blocks) + block_offsets
    remaining = (np.repeat(ends, n_blocks) - positions).astype(np.uint64)
    excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    block_hashes = splitmix64_mix(
        splitmix64_mix(uint64_view[positions] << excess_bits)
        + remaining * _HASH_MULTIPLIER
    )
    hashes = np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))
