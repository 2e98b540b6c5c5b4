"""A cache of token ids for the words that a worker process has already encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.arrays import Ragged, index_ranges, splitmix64_mix

# Per-entry overhead on top of the word's bytes and ids: a hash, an index and two offsets.
_ENTRY_BYTES = 28
# Longer words, such as URLs and encoded blobs, rarely repeat and aren't cached.
_MAX_WORD_BYTES = 64


class WordCache:
    """Encodes words with ``encode`` and caches up to ``max_bytes`` of results.

    Frequent words appear early, so a full cache stops admitting entries rather than evicting.
    Words are looked up by hash and verified by their bytes: lookup cost scales with the words
    requested, and a hash collision only causes a word to be encoded again.
    """

    def __init__(self, encode: Callable[[Ragged], Ragged], max_bytes: int) -> None:
        self._encode, self._room = encode, max_bytes
        # A trailing sentinel that matches no word keeps every binary search in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, np.int32)
        self._words = self._ids = pa.array([b""], pa.large_binary())

    def ids_of(self, words: Ragged) -> pa.Array:
        """Return each word's token ids as one binary value. Words must be non-empty."""
        dict_encoded = words.to_arrow().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        hashes = word_hashes(dict_encoded.dictionary)
        # Search in ascending order for CPU cache locality.
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int32)
        entries[order] = self._entries[np.searchsorted(self._hashes, hashes[order])]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct_words))

        new_words = Ragged.from_arrow(distinct_words.take(misses))
        new_ids = self._encode(new_words)
        self._remember(hashes[misses], new_words, new_ids)

        positions = np.arange(len(distinct_words))
        positions[misses] = len(distinct_words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids.take(entries), new_ids.to_arrow()])
        return ids.take(positions[dict_encoded.indices.to_numpy()])

    def _remember(self, hashes: np.ndarray, words: Ragged, ids: Ragged) -> None:
        entry_sizes = _ENTRY_BYTES + words.lengths + ids.lengths * ids.values.itemsize
        admitted = np.flatnonzero(words.lengths <= _MAX_WORD_BYTES)
        admitted = admitted[np.cumsum(entry_sizes[admitted]) <= self._room]
        if not len(admitted):
            return
        admitted = admitted[np.argsort(hashes[admitted])]
        positions = np.searchsorted(self._hashes, hashes[admitted])
        self._hashes = np.insert(self._hashes, positions, hashes[admitted])
        self._entries = np.insert(
            self._entries, positions, len(self._words) + np.arange(len(admitted))
        )
        self._words = pa.concat_arrays([self._words, words.to_arrow().take(admitted)])
        self._ids = pa.concat_arrays([self._ids, ids.to_arrow().take(admitted)])
        self._room -= entry_sizes[admitted].sum()


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of the first ``_MAX_WORD_BYTES`` bytes of each word."""
    word_bytes = Ragged.from_arrow(words)
    starts = word_bytes.offsets[:-1]
    prefixes = word_bytes.spans(
        starts, np.minimum(word_bytes.offsets[1:], starts + _MAX_WORD_BYTES)
    )
    positions = index_ranges(np.ones_like(starts), prefixes.lengths).astype(np.uint64)
    return np.add.reduceat(
        splitmix64_mix(positions << np.uint64(8) | prefixes.values),
        prefixes.offsets[:-1],
    )
