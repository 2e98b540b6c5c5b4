"""Test the toxicity classifier on held-out texts and degenerate training data."""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    generate_text,
    table,
)
from tillsight.llm import queries
from tillsight.llm.toxicity import train_toxicity

# Made-up insults used as test data.
INSULTS = ["gruzzock", "blivvet", "skwonk"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def text(n: int, toxic: bool) -> str:
    insults = (
        f" {INSULTS[n % 3]} {generate_text(n, 5)} {INSULTS[n % 2]}" if toxic else ""
    )
    return f"{generate_text(('start', n), 40)}{insults} {generate_text(('end', n), 20 + n % 90)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, text(n, n % 5 == 0)) for n in range(400)]
    edge_case_docs = [(400, None), (401, ""), (None, text(0, True)), docs[0], docs[1]]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (400, 0),
        (401, 0),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, docs + edge_case_docs),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_classifies_held_out_texts(spark, model):
    held_out_df = make_documents_df(
        spark, [(n, text(n, n % 2 == 0)) for n in range(1000, 1200)]
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in model.score(held_out_df).collect()
    )
    non_toxic = model.drop_toxic(held_out_df).toArrow()
    assert sorted(non_toxic["doc_id"].to_pylist()) == list(range(1001, 1200, 2))
    assert non_toxic.column_names == held_out_df.columns


def test_detects_spelling_variants_and_insults_at_end_of_long_text(spark, model):
    long_text = generate_text("long", 20_000)
    texts = [
        f"{generate_text(1, 50)} GRUZZOCKS!! unblivvety",
        long_text,
        long_text + f" {' '.join(INSULTS)}" * 100,
    ]
    scored_df = model.score(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 1]


def test_scores_every_edge_case_row(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    scored = model.score(
        make_documents_df(spark, rows).withColumn("score", F.lit("stale"))
    ).toArrow()
    scores = scored["score"].to_pylist()
    assert len(scores) == len(rows) and all(0 <= score < 0.7 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[-1] == scores[-2]
    assert_extra_columns_intact(scored)
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_features_are_scaled_by_log_count_ratio(spark):
    docs_df = make_documents_df(spark, [(n, "x" if n < 10 else "y") for n in range(40)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(n, int(n < 10)) for n in range(40)])
    )
    # " x " occurs in 10 toxic texts and " y " in 30 clean ones; the class priors are 1/4 and 3/4.
    expected = [-math.log(30 / 0.75 + 1), math.log(10 / 0.25 + 1)]
    assert sorted(model.ratios) == pytest.approx(expected)
    assert np.all(model.weights > 0)


@pytest.mark.parametrize(
    "n_labels, bound, score", [(0, 9, 1 / 2), (8, 9, 1 / 10), (8, 2, 1 / 4)]
)
def test_single_class_predicts_smoothed_prior_of_capped_sample(
    spark, n_labels, bound, score
):
    docs_df = make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(8)])
    model = train_toxicity(
        docs_df, make_labels_df(spark, [(n, 0) for n in range(n_labels)]), bound
    )
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 8
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = dict(
        queries.read_corpus_table(spark, corpus_dir, "labels")[
            "doc_id", "toxic"
        ].collect()
    )
    scored = queries.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    predictions_and_labels = [
        (row.predicted, labels.get(row.doc_id)) for row in scored if row.held_out
    ]
    tp, fn, fp = (
        predictions_and_labels.count(pair) for pair in ((1, 1), (0, 1), (1, 0))
    )
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.97
