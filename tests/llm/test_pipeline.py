"""End-to-end tests of each pipeline stage, including edge-case rows and task retries."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    replace_words,
    generate_text,
    table,
)
from tests.test_lost_tasks import fail_first_attempt
from tillsight.llm.tokenizer import TOKEN_ID_DTYPE

# The insult and the card number are synthetic test values.
INSULT, CARD = "gruzzock", "4111111111111111"
PASSAGE = generate_text("passage", 60)
ORIGINAL = generate_text("original", 300)
CLEAN_DOCS = {n: generate_text(n, 80) for n in range(60)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} {INSULT} {generate_text(-n, 30)} {INSULT}"
    for n in range(60, 90)
}
INJECTED_DOCS = {
    100: ORIGINAL,
    101: ORIGINAL,
    102: replace_words(ORIGINAL, 2, 0),
    103: f"{generate_text(103, 90)}\n{PASSAGE}",
    104: f"{generate_text(104, 90)}\n{PASSAGE}",
    105: PASSAGE,
    106: f"{generate_text(106, 20)} {CARD}",
    107: generate_text("very long", 5_000),
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS[:8], start=200))


def write_corpus(spark, corpus_dir, rows, label_rows):
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long")}
        | dict.fromkeys(["score", "removed_spans", "pseudonyms"], F.lit("given"))
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.coalesce(1).write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return outputs keyed by stage name. Every task that reads a stage's input fails once."""
    rows = [
        *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS | EDGE_CASE_DOCS).items(),
        (None, "no id"),
        (0, CLEAN_DOCS[0]),
    ]
    label_rows = [(n, int(n in TOXIC_DOCS)) for n in range(85)]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, label_rows
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {"input": docs_df.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        flaky_df = fail_first_attempt(
            docs_df.select(F.struct("*").alias("row"))
        ).select("row.*")
        stage(spark, flaky_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        results[name] = docs_df.toArrow()
    return results


def get_texts_by_id(output: pa.Table) -> dict:
    return dict(zip(output["doc_id"].to_pylist(), output["text"].to_pylist()))


def test_all_stages_except_last_preserve_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].schema == outputs["input"].schema
        assert_extra_columns_intact(outputs[name])
        for row in outputs[name].to_pylist():
            assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def test_each_stage_removes_only_expected_documents(outputs):
    id_counts = [Counter(output["doc_id"].to_pylist()) for output in outputs.values()][
        :-1
    ]
    removed_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [set(TOXIC_DOCS), {0, 101, 102}, {105}, set()]


def test_only_injected_texts_are_modified(outputs):
    before = get_texts_by_id(outputs["input"])
    after = get_texts_by_id(outputs["pii"])
    assert {doc_id for doc_id in after if after[doc_id] != before[doc_id]} == {104, 106}
    assert after[104] == generate_text(104, 90)
    assert re.fullmatch(rf"{generate_text(106, 20)} 4\d{{15}}", after[106])


def test_packed_tokens_decode_to_cleaned_texts(outputs, byte_tokenizer):
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for piece in outputs["packing"].sort_by("piece").to_pylist():
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["ids"], TOKEN_ID_DTYPE
        ).tolist()
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1], False)
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == {
        doc_id: text or "" for doc_id, text in get_texts_by_id(outputs["pii"]).items()
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
