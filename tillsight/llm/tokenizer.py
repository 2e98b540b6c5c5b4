"""Load tokenizer files and encode text efficiently in Spark tasks.

``.json`` files are loaded with the tokenizers library and ``.model`` files with sentencepiece.
Texts are encoded without added special tokens, truncation or padding; special token strings inside
a text follow the library's default behaviour.
"""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.arrays import Ragged, is_space, lengths_to_offsets, sorted_distinct
from tillsight.llm.word_memory import WordCache

# Token ids are stored as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Maximum size of the word cache, per tokenizer and process.
_REMEMBERED_BYTES = 24 << 20
_ENCODE_BATCH_SIZE = 128
# Normalizers and pre-tokenizers with a known effect on words and whitespace.
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    _COLLAPSE_WHITESPACE,
)
_WORD_REGEX_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _WORD_REGEX_SPLIT,
)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialised to the executors with the tasks that use it.

    ``digest`` hashes the file content and the library version. ``wordwise`` means that no token or
    rule crosses a word boundary, and ``byte_level`` that a text's tokens concatenate to exactly
    its bytes. Each flag is set only for definitions known to have that property.
    """

    digest: str
    library: str
    content: bytes = field(repr=False, compare=False)
    special_strings: tuple[bytes, ...] = ()
    wordwise: bool = False
    byte_level: bool = False
    ignores_spacing: bool = False
    ignores_case: bool = False

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a tokenizer file from the driver's local file system."""
        content = Path(path).read_bytes()
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        properties = (
            _infer_tokenizer_properties(json.loads(content))
            if library == "tokenizers"
            else {}
        )
        return cls(digest, library, content, **properties)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text."""
        return _get_encoder(self).encode(texts)

    def spellings(self) -> Ragged:
        """Return the bytes of each token in a byte-level vocabulary, indexed by token id."""
        return _load_token_bytes(self)


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of ASCII whitespace that follows a word.

    Splitting the input at these offsets doesn't change a wordwise tokenizer's ids. The preceding
    character must not be whitespace of any kind, so UTF-8 ranges containing whitespace are skipped.
    """
    data = texts.values
    candidates = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    two_back, three_back = (data.take(candidates - lag, mode="clip") for lag in (2, 3))
    is_safe = (two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))
    return sorted_distinct(np.concatenate([candidates[is_safe], texts.offsets]))


class _Encoder:
    """A loaded tokenizer. Caches token ids per word if the tokenizer is wordwise."""

    def __init__(self, file: TokenizerFile) -> None:
        self._file = file
        self._memory = WordCache(self._encode_words, _REMEMBERED_BYTES)
        if file.library == "sentencepiece":
            self._tokenizer = SentencePieceProcessor(model_proto=file.content)
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_buffer(file.content)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()

    def encode(self, texts: Ragged) -> Ragged:
        if not self._file.wordwise:
            return self._encode_each(texts)
        boundaries = find_word_boundaries(texts)
        ids_by_word = Ragged.from_arrow(
            self._memory.ids_of(Ragged(texts.values, boundaries)), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, concatenating them if byte lengths can map the tokens back to words.

        The overhead of a call is as large as the cost of encoding one word. Words are only
        concatenated where a word boundary separates them.
        """
        if not self._file.byte_level:
            return self._encode_each(words)
        boundaries = find_word_boundaries(Ragged(words.values, words.offsets[[0, -1]]))
        split_mask = ~np.isin(words.offsets, boundaries[:-1], kind="table")
        split_mask[::_ENCODE_BATCH_SIZE] = True
        ids = self._encode_each(Ragged(words.values, words.offsets[split_mask])).values
        token_offsets = lengths_to_offsets(self._file.spellings().lengths[ids])
        return Ragged(ids, np.searchsorted(token_offsets, words.offsets))

    def _encode_each(self, texts: Ragged) -> Ragged:
        strings = (
            texts.to_arrow(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = [], [0]
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            for row in self._call_library(strings[start : start + _ENCODE_BATCH_SIZE]):
                ids += row
                offsets.append(len(ids))
        return Ragged(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _call_library(self, strings: list[str]) -> list[list[int]]:
        if self._file.library == "sentencepiece":
            return self._tokenizer.encode(strings, num_threads=1)
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


_get_encoder = lru_cache(maxsize=2)(_Encoder)


@lru_cache(maxsize=2)
def _load_token_bytes(file: TokenizerFile) -> Ragged:
    # Byte-level vocabularies map printable Latin-1 bytes to themselves, the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    definition = json.loads(file.content)
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1", errors="replace")
        for token, token_id in definition["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return Ragged.from_arrow(
        pa.array([bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)])
    )


def _infer_tokenizer_properties(definition: dict) -> dict:
    normalizers = _flatten_steps(definition.get("normalizer"), "normalizers")
    pre_tokenizers = _flatten_steps(definition.get("pre_tokenizer"), "pretokenizers")
    added_tokens = definition.get("added_tokens", [])
    is_predictable = not definition["model"].get("dropout") and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    is_plain_byte_step = [
        step["type"] == "ByteLevel" and not step["add_prefix_space"]
        for step in pre_tokenizers
    ]
    byte_level = (
        is_predictable
        and not normalizers
        and is_plain_byte_step == [True]
        and definition["model"].get("type") == "BPE"
        and definition["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
    )
    ignores_spacing = (
        is_predictable
        and all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _SPACE_DROPPING_SPLITS for step in pre_tokenizers[:1])
        and all(is_plain_byte_step[1:])
    )
    return {
        "special_strings": tuple(token["content"].encode() for token in added_tokens),
        "wordwise": ignores_spacing
        or (byte_level and pre_tokenizers[0].get("use_regex", True)),
        "byte_level": byte_level,
        "ignores_spacing": ignores_spacing,
        "ignores_case": ignores_spacing and {"type": "Lowercase"} in normalizers,
    }


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step is None:
        return []
    return step[sequence_key] if step["type"] == "Sequence" else [step]
