"""Test that the size-limited word cache returns the same token IDs as uncached encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.llm import word_memory
from tillsight.llm.arrays import Ragged
from tillsight.llm.word_memory import WordCache

CALLS = st.lists(
    st.lists(st.text("ab\0é", min_size=1, max_size=4).map(str.encode)), max_size=5
)


class RecordingWordCache:
    """WordCache wrapper that uses a word's bytes as its token IDs and records each word encoded."""

    def __init__(self, max_bytes: int) -> None:
        self.encoded = []
        self._memory = WordCache(self._encode, max_bytes)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        return self._memory.ids_of(
            Ragged.from_arrow(pa.array(words, pa.binary()))
        ).to_pylist()

    def _encode(self, words: Ragged) -> Ragged:
        self.encoded += [word.tobytes() for word in words]
        return words


@settings(deadline=None)
@given(CALLS, st.integers(0, 400))
def test_token_ids_are_independent_of_cache_size(calls, max_bytes):
    cache = RecordingWordCache(max_bytes)
    assert [cache(words) for words in calls] == calls


@settings(deadline=None)
@given(CALLS)
def test_word_is_encoded_once_while_cache_has_capacity(calls):
    cache = RecordingWordCache(1 << 20)
    for words in calls:
        cache(words)
    assert sorted(cache.encoded) == sorted({word for words in calls for word in words})


@pytest.mark.parametrize("max_bytes, late", [(50, b"late"), (1 << 20, b"long" * 1000)])
def test_word_that_does_not_fit_in_cache_is_reencoded(max_bytes, late):
    cache = RecordingWordCache(max_bytes)
    assert cache([b"early", late]) == cache([b"early", late]) == [b"early", late]
    assert cache.encoded == [b"early", late, late]


def test_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_memory, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    cache = RecordingWordCache(1 << 20)
    words = [b"one", b"two", b"three", b"two"]
    assert cache(words) == cache(words) == words
