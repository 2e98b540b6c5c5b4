"""Test that BPE encoding with word caching and chunk reuse exactly matches ``tokenizers``."""

import hashlib
import json
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import table_to_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    make_ragged,
    table,
)
from tillsight.llm import bpe, queries, tokenizer
from tillsight.llm.tokenizer import TOKEN_ID_DTYPE, TokenizerFile

FRAGMENTS = [
    *" \n\t  　\u0085\x1c'sAé7.语́",
    *("  ", "'ll", "the", "ing", " of", "<|endoftext|>", "<|", "👩"),
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def load_tokenizers(path: str | Path) -> tuple[TokenizerFile, Tokenizer]:
    return TokenizerFile.read(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def unsplit_tokenizer(byte_tokenizer, tmp_path_factory) -> Path:
    """Write a byte-level tokenizer with word splitting disabled and merges that span spaces."""
    definition = json.loads(Path(byte_tokenizer).read_bytes())
    definition["pre_tokenizer"]["use_regex"] = False
    definition["added_tokens"] = []
    for left, right in (("e", "Ġ"), ("s", "Ġ"), ("sĠ", "sĠ")):
        definition["model"]["vocab"][left + right] = len(definition["model"]["vocab"])
        definition["model"]["merges"].insert(0, [left, right])
    path = tmp_path_factory.mktemp("tokenizer") / "unsplit.json"
    path.write_text(json.dumps(definition))
    return path


@pytest.mark.parametrize(
    "name", ["byte_tokenizer", "word_tokenizer", "unsplit_tokenizer"]
)
def test_encode_matches_reference_tokenizer(request, name):
    tokenizer_file, reference = load_tokenizers(request.getfixturevalue(name))
    assert tokenizer_file.wordwise == (name != "unsplit_tokenizer")

    @many_examples
    @given(st.lists(edge_case_texts, max_size=5))
    def check(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in tokenizer_file.encode(make_ragged(texts))
        ] == expected

    check()


def test_word_cache_eviction_does_not_change_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2_000)
    tokenizer_file, reference = load_tokenizers(byte_tokenizer)
    for text in [generate_text(seed, 300) for seed in (1, 2, 1)]:
        assert (
            tokenizer_file.encode(make_ragged([text])).values.tolist()
            == reference.encode(text).ids
        )


@pytest.mark.parametrize("name", ["byte_tokenizer", "unsplit_tokenizer"])
def test_repairs_arbitrary_chunk_boundaries(request, name):
    tokenizer_file, reference = load_tokenizers(request.getfixturevalue(name))

    @many_examples
    @given(st.lists(st.lists(edge_case_texts, max_size=5), min_size=1, max_size=3))
    def check(chunked_texts):
        texts = ["".join(chunks) for chunks in chunked_texts]
        chunks = make_ragged(chunk for chunks in chunked_texts for chunk in chunks)
        boundaries = np.setdiff1d(chunks.offsets, make_ragged(texts).offsets)
        repaired = bpe.repair_chunk_boundaries(
            make_ragged(texts),
            tokenizer_file.encode(chunks).values,
            boundaries,
            tokenizer_file,
        )
        assert [ids.tolist() for ids in repaired] == [
            reference.encode(text).ids for text in texts
        ]

    check()


def test_repairs_special_token_split_across_chunks(byte_tokenizer):
    tokenizer_file, reference = load_tokenizers(byte_tokenizer)
    text = "some words<|endoftext|> more"
    offsets = [0, 14, 17, 28]
    chunks = make_ragged(text[start:end] for start, end in pairwise(offsets))
    ids = bpe.repair_chunk_boundaries(
        make_ragged([text]),
        tokenizer_file.encode(chunks).values,
        np.array([14, 17]),
        tokenizer_file,
    )
    assert ids.values.tolist() == reference.encode(text).ids and 50256 in ids.values


def test_documents_with_shared_chunks_round_trip(
    spark, byte_tokenizer, as_on_a_cluster
):
    passage = generate_text("shared", 600)
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(900))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *(
            (100 + n, f"{generate_text(n, 7 * n)} {passage}\n\n{generate_text(-n, 20)}")
            for n in range(12)
        ),
        *((200 + n, replace_words(passage, 2, n)) for n in range(3)),
        (300, cjk_text),
        (301, "前言" + cjk_text),
        (302, generate_text("very long", 120_000)),
        *[(303, passage), (None, passage)] * 2,
        (303, generate_text("same id", 200)),
        (None, None),
    ]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), byte_tokenizer, chunk_words=24
    )
    result = encoded_df.withColumn(
        "decoded", bpe.decode("ids", byte_tokenizer)
    ).collect()

    reference = Tokenizer.from_file(byte_tokenizer)
    expected = [
        (doc_id, pack_token_ids(reference.encode(t or "").ids), t or "")
        for doc_id, t in rows
    ]
    assert Counter(
        (row.doc_id, bytes(row.ids), row.decoded) for row in result
    ) == Counter(expected)
    assert all(row.n_tokens * TOKEN_ID_DTYPE.itemsize == len(row.ids) for row in result)
    reuse_ratios = {
        row.doc_id: row.reused_bytes / max(len(row.decoded.encode()), 1)
        for row in result
    }
    assert (
        min(reuse_ratios[doc_id] for doc_id in (100, 111, 200)) > 0.6
        and reuse_ratios[302] == 0
    )
    # Each word in the CJK text is three bytes, so most of its chunks are too short to reuse.
    assert min(reuse_ratios[300], reuse_ratios[301]) > 0.3


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, byte_tokenizer):
    rng = np.random.default_rng(0)
    # The first 256 ids are single bytes, so random sequences of them are usually invalid UTF-8.
    id_lists = [
        rng.integers(0, upper_bound, 40).tolist() for upper_bound in (256, 50_300) * 50
    ] + [[50256], []]
    ids_df = table(
        spark, [*((pack_token_ids(ids),) for ids in id_lists), (None,)], ids=pa.binary()
    )
    decoded = [
        text for (text,) in ids_df.select(bpe.decode("ids", byte_tokenizer)).collect()
    ]
    reference = Tokenizer.from_file(byte_tokenizer)
    assert decoded == [*reference.decode_batch(id_lists, skip_special_tokens=False), ""]


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        bpe.encode_documents(make_documents_df(spark, []), byte_tokenizer).collect()
        == []
    )


def test_rejects_lossy_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_documents(make_documents_df(spark, []), word_tokenizer)


def test_sample_corpus_digests_match_reference(spark, sample_dir, byte_tokenizer):
    reference = Tokenizer.from_file(byte_tokenizer)
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.bpe_round_trip(spark, sample_dir).drop("reused_bytes")
    assert sorted(table_to_rows(result.toArrow())) == sorted(expected)
