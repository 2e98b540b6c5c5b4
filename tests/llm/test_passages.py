"""Test shift-resistant chunking and exact removal of later occurrences of long passages."""

import random
import re

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    generate_text,
    make_ragged,
)
from tillsight.llm import queries
from tillsight.llm.chunking import GEAR_TABLE, find_anchors, chunk_bounds, gear_hashes
from tillsight.llm.passages import remove_repeated_passages

PASSAGE = generate_text("passage", 80)
SHORT = generate_text("short", 49)


def chunks(*texts: str | None) -> list[bytes]:
    batch = make_ragged(texts)
    return [chunk.tobytes() for chunk in batch.spans(*chunk_bounds(batch, 16))]


def make_unique_text(seed: object) -> str:
    """Generate filler text whose first and last words are unique to ``seed``."""
    return f"<{seed}> {generate_text(seed, 30)} <{seed}>"


def reference_deduplicated_words(
    texts: list[str], min_words: int = 50
) -> list[list[bytes]]:
    """Return each text's words, excluding any in a previously seen window of ``min_words``."""
    seen, deduplicated = set(), []
    for text in map(str.encode, texts):
        words, duplicate_indices = list(re.finditer(rb"\S+", text)), set()
        for index, (first, last) in enumerate(zip(words, words[min_words - 1 :])):
            window = text[first.start() : last.end()]
            if window in seen:
                duplicate_indices.update(range(index, index + min_words))
            seen.add(window)
        deduplicated.append(
            [
                word[0]
                for index, word in enumerate(words)
                if index not in duplicate_indices
            ]
        )
    return deduplicated


def collect_words(df) -> list[list[bytes]]:
    return [text.encode().split() for _, text in sorted(df["doc_id", "text"].collect())]


CASES = {
    "first copy stays": (
        f"{make_unique_text(1)} {PASSAGE} {make_unique_text(2)}",
        None,
    ),
    "inside a line": (
        f"{make_unique_text(3)} {PASSAGE} {make_unique_text(4)}",
        f"{make_unique_text(3)} {make_unique_text(4)}",
    ),
    "a line of its own": (
        f"{make_unique_text(5)}\n{PASSAGE}\n{make_unique_text(6)}",
        f"{make_unique_text(5)}\n{make_unique_text(6)}",
    ),
    "end of a line": (
        f"{make_unique_text(7)} {PASSAGE}\n{make_unique_text(8)}",
        f"{make_unique_text(7)}\n{make_unique_text(8)}",
    ),
    "at both ends": (
        f"{PASSAGE} {make_unique_text(9)} {PASSAGE}\n",
        make_unique_text(9),
    ),
    "the whole text": (PASSAGE, ""),
    "too short, first": (
        f"{make_unique_text(10)} {SHORT} {make_unique_text(11)}",
        None,
    ),
    "too short, again": (
        f"{make_unique_text(12)} {SHORT} {make_unique_text(13)}",
        None,
    ),
    "within one text": (
        f"{generate_text('x', 60)} | {generate_text('x', 60)} ||",
        f"{generate_text('x', 60)} | ||",
    ),
    "a line over and over": (
        "\n".join([make_unique_text(14)] * 500),
        make_unique_text(14),
    ),
    "a word over and over": (
        f"{make_unique_text(16)}{' spam' * 200} {make_unique_text(17)}",
        f"{make_unique_text(16)} spam {make_unique_text(17)}",
    ),
    "very long, first": (generate_text("long", 100_000), None),
    "very long, shifted": (
        f"{make_unique_text(15)} {generate_text('long', 100_000)}",
        make_unique_text(15),
    ),
}


@pytest.fixture(scope="module")
def shortened(spark):
    rows = enumerate(text for text, _ in CASES.values())
    result = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .toArrow()
        .sort_by("doc_id")
    )
    assert_extra_columns_intact(result)
    return dict(zip(CASES, result.to_pylist(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_removes_duplicate_passages_at_exact_boundaries(shortened, case):
    (text, expected), row = CASES[case], shortened[case]
    assert row["text"] == (text if expected is None else expected)
    remaining = bytearray(text.encode())
    for span in reversed(row["removed_spans"]):
        del remaining[span["start"] : span["end"]]
    assert remaining.decode() == row["text"]


def test_detects_all_minimum_length_duplicates(spark, as_on_a_cluster):
    rows = [
        (
            n,
            f"{make_unique_text(n)} {generate_text(('p', n % 400), 50)} {make_unique_text(-n - 1)}",
        )
        for n in range(800)
    ]
    rows += [
        (
            n,
            f"{make_unique_text(n)} {generate_text(('p', 0), 50)} {make_unique_text(-n - 1)}",
        )
        for n in range(800, 1200)
    ]
    result = dict(
        remove_repeated_passages(make_documents_df(spark, rows))[
            "doc_id", "text"
        ].collect()
    )
    assert result == {
        n: text if n < 400 else f"{make_unique_text(n)} {make_unique_text(-n - 1)}"
        for n, text in rows
    }


def test_handles_edge_case_rows(spark):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS[:8]))
    rows = [
        *edge_case_rows,
        (50, PASSAGE),
        (50, PASSAGE),
        (51, PASSAGE),
        (51, make_unique_text(1)),
        (None, PASSAGE),
    ]
    result = remove_repeated_passages(make_documents_df(spark, rows))[
        "doc_id", "text"
    ].collect()
    expected = [
        *edge_case_rows,
        (50, PASSAGE),
        (50, PASSAGE),
        (51, ""),
        (51, make_unique_text(1)),
        (None, ""),
    ]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    docs = make_documents_df(spark, [(1, PASSAGE), (2, PASSAGE)])
    remove_repeated_passages(docs).filter("text != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = sorted(queries.read_corpus_table(spark, sample_dir, "documents").collect())
    expected = reference_deduplicated_words([doc.text for doc in docs])
    assert collect_words(queries.deduplicated_passages(spark, sample_dir)) == expected


def test_detects_duplicate_passage_despite_earlier_partial_matches(spark):
    words = PASSAGE.split()
    excerpts = [
        f"{make_unique_text(n)} {' '.join(words[n : n + 49])} {make_unique_text(-n - 1)}"
        for n in range(32)
    ]
    texts = [
        *excerpts,
        f"{make_unique_text('a')} {PASSAGE}",
        f"{PASSAGE} {make_unique_text('b')}",
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        *texts[:-1],
        make_unique_text("b"),
    ]


@pytest.mark.parametrize("min_words", [10, 23, 50])
def test_concatenated_random_excerpts_match_brute_force(
    spark, as_on_a_cluster, min_words
):
    rng = random.Random(min_words)
    sources = [
        generate_text("source", 400).split(),
        rng.choices("01", k=400),
        [word * 30 for word in generate_text("long words", 200).split()],
        ["tick", "tock\n"] * 100,
    ]

    def sample_excerpt():
        words = rng.choice(sources)
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, 2 * min_words)])

    texts = [
        " ".join(sample_excerpt() for _ in range(rng.randint(0, 5))) for _ in range(200)
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), min_words
    )
    assert collect_words(result) == reference_deduplicated_words(texts, min_words)


@pytest.mark.parametrize(
    "letters", [["a ", "b "], ["on ", "ought ", "é\n"], "这是一个句子"]
)
def test_passage_anchor_is_shift_invariant(letters):
    rng = random.Random(0)
    for seed in range(200):
        passage = "".join(rng.choices(letters, k=50)).strip()
        prefix = f"{generate_text(seed, seed % 40)} "
        (start,), (end,) = find_anchors(make_ragged([passage]), 50).chunks
        anchors = find_anchors(
            make_ragged([f"{prefix}{passage} {make_unique_text(seed)}"]), 50
        )
        offset = len(prefix.encode())
        context = dict(zip(zip(*anchors.chunks), zip(*anchors.contexts)))[
            start + offset, end + offset
        ]
        assert context[0] <= offset and offset + len(passage.encode()) <= context[1]


def test_gear_hashes_match_rolling_hash_reference():
    texts = [generate_text(1, 20), "", "ab", generate_text(2, 5)]
    expected = []
    for text in texts:
        state = 0
        for byte in text.encode():
            state = ((state << 1) + int(GEAR_TABLE[byte])) % 2**16
            expected.append(state)
    assert (
        gear_hashes(make_ragged(texts), np.arange(1, len(expected) + 1)).tolist()
        == expected
    )


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 500),
        "spam " * 300,
        generate_text(2, 500),
    ]
    assert chunks(*texts) == [chunk for text in texts for chunk in chunks(text)]
    assert all(b"".join(chunks(text)) == (text or "").encode() for text in texts)


def test_insertion_changes_only_nearby_chunks():
    prefix = generate_text(1, 1000)
    suffix = generate_text(2, 1000)
    original = chunks(f"{prefix} {suffix}")
    shifted = chunks(f"{prefix} new words {suffix}")
    assert len(original) > 150 and len(set(original) - set(shifted)) <= 5
