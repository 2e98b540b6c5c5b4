"""Test that token counts match the tokenizer libraries and only distinct misses are cached."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import table_to_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillsight.llm import queries
from tillsight.llm.token_counts import count_tokens, normalise
from tillsight.llm.tokenizer import TokenizerFile


def make_reference_counter(path) -> callable:
    if str(path).endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "piece_bpe_32k.model"])
def test_counts_match_reference_tokenizer(
    spark, tokenizer_dir, tmp_path, as_on_a_cluster, name
):
    variants = [
        convert_case(text)
        for text in EDGE_CASE_TEXTS[1:]
        for convert_case in (str.upper, str.lower)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *variants,
                generate_text("very long", 60_000),
                *["a hot text"] * 30,
            ]
        ),
        *[(1, "a repeated row"), (None, "no id")] * 2,
    ]
    result_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_dir / name, str(tmp_path)
    )
    reference_count = make_reference_counter(tokenizer_dir / name)
    expected = [
        (doc_id, len((t or "").encode()), reference_count(t or ""), False)
        for doc_id, t in rows
    ]
    assert Counter(table_to_rows(result_df.toArrow())) == Counter(expected)


def test_only_distinct_cache_misses_are_appended(
    spark, word_tokenizer, byte_tokenizer, tmp_path
):
    def run_with_cache(texts, tokenizer):
        counts_df = count_tokens(
            make_documents_df(spark, enumerate(texts)), tokenizer, str(tmp_path)
        )
        return [row.was_cached for row in sorted(counts_df.collect())], len(
            pq.read_table(tmp_path)
        )

    assert run_with_cache(["Red  fox", "red fox\n", "hen"], word_tokenizer) == (
        [False] * 3,
        2,
    )
    assert run_with_cache(["RED FOX", "owl", "owl"], word_tokenizer) == (
        [True, False, False],
        3,
    )
    assert run_with_cache(["owl", "hen"], word_tokenizer) == ([True, True], 3)
    assert run_with_cache(["owl", "Owl"], byte_tokenizer) == ([False, False], 5)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "J̌", "<|ENDOFTEXT|>", "A\x0bB\x0c"]
)
def test_normalisation_preserves_token_count(word_tokenizer, text):
    normalised = normalise(text.encode(), TokenizerFile.read(word_tokenizer)).decode()
    reference_count = make_reference_counter(word_tokenizer)
    assert reference_count(normalised) == reference_count(text)


def test_empty_input_returns_no_rows(spark, word_tokenizer, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, []), word_tokenizer, str(tmp_path)
        ).collect()
        == []
    )


def test_sample_corpus_counts_match_reference(spark, sample_dir, word_tokenizer):
    reference_count = make_reference_counter(word_tokenizer)
    docs = table_to_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len(text.encode()), (n := reference_count(text)), n > 2048)
        for doc_id, text in docs
    ]
    result_df = queries.document_token_counts(spark, sample_dir)
    assert sorted(table_to_rows(result_df.toArrow())) == sorted(expected)
