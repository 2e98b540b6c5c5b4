"""Test that sequence packing includes each token once, respects capacity and is near-optimal."""

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text, table
from tillsight.llm import queries
from tillsight.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tillsight.llm.tokenizer import TOKEN_ID_DTYPE

RNG = np.random.default_rng(0)
LENGTH_DISTRIBUTIONS = {
    "uniform": RNG.integers(1, 101, 3000).tolist(),
    "one hot length": [41] * 2000 + RNG.integers(1, 101, 1000).tolist(),
    "tiny beside large": [1] * 3000 + [60] * 20,
}


def make_pieces_df(spark, lengths):
    column_types = dict.fromkeys(["doc_id", "piece", "length", "ids_crc32"], pa.int64())
    return table(
        spark, [(n, 0, length, 0) for n, length in enumerate(lengths)], **column_types
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_group_sequences(rows, capacity: int) -> dict[int, list]:
    """Group pieces by sequence id, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def expected_pieces(rows, tokenizer_path: str, capacity: int) -> Counter:
    reference = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def count_pieces(rows) -> Counter:
    return Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)


@pytest.mark.parametrize(
    "lengths", LENGTH_DISTRIBUTIONS.values(), ids=LENGTH_DISTRIBUTIONS
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    packed = pack_pieces(make_pieces_df(spark, lengths), 100).collect()
    assert sorted((row.doc_id, row.length) for row in packed) == list(
        enumerate(lengths)
    )
    assert len(validate_and_group_sequences(packed, 100)) <= 1.01 * best_fit_decreasing(
        lengths, 100
    )


def test_uses_best_fit_regardless_of_partitioning(spark, configure):
    pieces = make_pieces_df(spark, [9, 7, 7, 6, 4, 3, 2, 1])
    packed = pack_pieces(pieces, 10).collect()
    layout = sorted(
        [row.length for row in rows]
        for rows in validate_and_group_sequences(packed, 10).values()
    )
    assert layout == [[6, 4], [7, 2], [7, 3], [9, 1]]
    configure({"spark.sql.shuffle.partitions": 1})
    assert sorted(pack_pieces(pieces.repartition(5), 10).collect()) == sorted(packed)


def test_splits_packs_and_assembles_edge_case_documents(spark, byte_tokenizer):
    boundary_texts = ["a" + " a" * n for n in (61, 62, 63, 126, 127)]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, generate_text("very long", 30_000)]
    rows = [*enumerate(texts), *[(3, "a repeated row"), (None, "no id")] * 2]
    packed = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), byte_tokenizer, 64, 2), 64
    )
    assert count_pieces(packed.collect()) == expected_pieces(rows, byte_tokenizer, 64)

    sequences = validate_and_group_sequences(packed.collect(), 64)
    assert {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_empty_input_returns_no_sequences(spark, byte_tokenizer):
    pieces = split_into_pieces(make_documents_df(spark, []), byte_tokenizer, 8, 2)
    assert pack_pieces(pieces, 8).collect() == []


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="size from 1 to 10"):
        pack_pieces(make_pieces_df(spark, [3, 11]), 10)


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, byte_tokenizer):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    docs = queries.read_corpus_table(spark, sample_dir, "documents")[
        "doc_id", "text"
    ].collect()
    assert count_pieces(packed) == expected_pieces(docs, byte_tokenizer, 1024)
    assert (
        len(validate_and_group_sequences(packed, 1024))
        <= 1.01 * sum(row.length for row in packed) / 1024
    )
