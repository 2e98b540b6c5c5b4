"""Content-defined chunking with a gear rolling hash.

The hash is evaluated at each word end, and a chunk boundary is placed at the minimum of every
sliding window of ``window`` words. Boundaries therefore depend only on nearby bytes: an insertion
shifts adjacent boundaries and leaves all other chunks unchanged. Using local minima instead of a
bit mask also caps chunks at ``window`` words, so any long enough passage contains complete chunks.
"""

from typing import NamedTuple

import numpy as np

from tillsight.llm.arrays import (
    Ragged,
    index_ranges,
    is_space,
    splitmix64_mix,
    run_starts,
    sorted_distinct,
)

# Each step shifts the 16-bit hash by one bit, so it depends on the last 16 bytes.
_HASH_BYTES = 16
# This many words, each followed by a space, span at least _HASH_BYTES bytes.
_HASH_WORDS = _HASH_BYTES // 2
GEAR_TABLE = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
# In shorter passages, every chunk boundary may depend on the surrounding text.
MIN_PASSAGE_WORDS = _HASH_WORDS + 2


class Anchors(NamedTuple):
    """Start and end offsets of anchor chunks and of the contexts spanned by their passages."""

    chunks: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]


def word_spans(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in UTF-8 texts.

    Words are delimited by ASCII whitespace. Chinese and Japanese don't use it, so each of their
    characters (U+3000 to U+9FFF, detected by lead byte) also starts a word.
    """
    data = texts.values
    starts, ends = texts.runs(~is_space(data))
    cjk_starts = np.flatnonzero(data - np.uint8(0xE3) <= 0xE9 - 0xE3)
    if len(cjk_starts):
        splits = cjk_starts[~np.isin(cjk_starts, starts, kind="table")]
        starts, ends = (
            np.sort(np.concatenate([offsets, splits])) for offsets in (starts, ends)
        )
    return starts, ends


def gear_hashes(texts: Ragged, ends: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` up to each exclusive offset in ``ends``.

    The hash resets to zero at the start of each text. It is vectorised over all positions by
    repeatedly doubling the number of bytes each entry covers.
    """
    state = np.concatenate([np.zeros(1, np.uint16), GEAR_TABLE.take(texts.values)])
    for shift in (1, 2, 4, 8):
        state[shift:] += state[:-shift] << np.uint16(shift)
    text_starts = texts.offsets[texts.rows_at(ends - 1)]
    steps = np.minimum(ends - text_starts, _HASH_BYTES)
    return state[ends] - (state[text_starts].astype(np.int64) << steps).astype(
        np.uint16
    )


def chunk_bounds(texts: Ragged, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the chunks.

    Chunks cover the texts without gaps or overlaps and average ``window / 2`` words.
    """
    return _split_into_chunks(texts, word_spans(texts)[1], window)


def find_anchors(texts: Ragged, n_words: int) -> Anchors:
    """Find the anchor chunks for passages of ``n_words`` words, each with its passages' span.

    A passage's anchor is the longest chunk containing one of its middle words. These words are more
    than a window from either end, so identical passages have identical anchors regardless of the
    surrounding text. Short chunks, which can repeat by chance, are rarely selected.
    """
    window = max((n_words - _HASH_WORDS) * 2 // 5, 1)
    middle = range(_HASH_WORDS + window, n_words - window + 1)
    word_starts, word_ends = word_spans(texts)
    starts, ends = _split_into_chunks(texts, word_ends, window)
    words_per_chunk = np.diff(np.searchsorted(word_ends, ends, "right"), prepend=0)
    sort_keys = np.repeat(
        (starts - ends) << 32 | np.arange(len(starts)), words_per_chunk
    )
    first_words = _passage_start_indices(texts, word_ends, n_words)
    anchor_idx = (
        _sliding_minimum(sort_keys, len(middle))[first_words + middle.start]
        & 0xFFFFFFFF
    )
    is_new_anchor = run_starts(anchor_idx)
    anchor_idx = anchor_idx[is_new_anchor]
    last_words = first_words[np.roll(is_new_anchor, -1)] + n_words - 1
    return Anchors(
        (starts[anchor_idx], ends[anchor_idx]),
        (word_starts[first_words[is_new_anchor]], word_ends[last_words]),
    )


def _passage_start_indices(
    texts: Ragged, word_ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the indices of words that start a passage of ``n_words`` words within one text."""
    word_offsets = np.searchsorted(word_ends, texts.offsets, "right")
    return index_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - n_words + 1, 0)
    )


def _split_into_chunks(
    texts: Ragged, word_ends: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    sort_keys = gear_hashes(texts, word_ends).astype(np.int64) << 32 | np.arange(
        len(word_ends)
    )
    minima = _sliding_minimum(sort_keys, window)[
        _passage_start_indices(texts, word_ends, window)
    ]
    cut_points = word_ends[minima[run_starts(minima)] & 0xFFFFFFFF]
    boundaries = sorted_distinct(np.concatenate([cut_points, texts.offsets]))
    return boundaries[:-1], boundaries[1:]


def _sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
