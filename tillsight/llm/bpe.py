"""Byte-level BPE encoding and decoding, with duplicate chunks encoded only once.

Texts are split into content-defined chunks. Each chunk that occurs more than once in the corpus is
encoded by a single task, and its token ids are joined back to the documents that contain it. The
remaining spans are then encoded per document, and the tokens at chunk boundaries are repaired.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    Ragged,
    index_ranges,
    lengths_to_offsets,
    sorted_distinct,
)
from tillsight.llm.batches import make_arrow_udf, map_slices
from tillsight.llm.chunking import chunk_bounds
from tillsight.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    bloom_left_join,
    with_text,
)
from tillsight.llm.tokenizer import TOKEN_ID_DTYPE, TokenizerFile, find_word_boundaries
from tillsight.llm.workspace import Stage, workspace
from tillsight.operators.skew import salted_join
from tillsight.sources.storage import materialise

_CHUNK_SCHEMA = "digest BINARY, doc BIGINT, version BIGINT, start INT, length INT"
_ENCODED_SCHEMA = "doc_id BIGINT, ids BINARY, n_tokens BIGINT, reused_bytes BIGINT"
# Below this size, re-encoding a chunk is cheaper than looking it up.
_MIN_CHUNK_BYTES = 128


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    chunk_words: int = 128,
    round_trip: bool = False,
) -> DataFrame:
    """Encode documents to token ids that exactly match the output of the tokenizers library.

    Returns one row per input row, including duplicates: ``doc_id``, ``ids`` (little-endian
    unsigned 32-bit integers), ``n_tokens`` and ``reused_bytes`` (bytes covered by shared chunks).
    Chunks average ``chunk_words`` words. Other columns are ignored, null document ids are
    preserved, and null or empty texts produce no tokens. Texts are never truncated.

    If ``round_trip`` is set, a ``decoded`` column is added. This is equivalent to calling
    :func:`decode` afterwards, but avoids a second Python worker per task.
    """
    tokenizer = _load_byte_level_tokenizer(tokenizer_path)
    texts_df = select_keyed_texts(docs_df)
    with workspace(docs_df.sparkSession, "bpe") as stage:
        chunks_df = stage(
            map_slices(
                texts_df, partial(_hash_chunks, window=2 * chunk_words), _CHUNK_SCHEMA
            )
        )
        encoded_df = materialise(
            _encode_shared_chunks(chunks_df, docs_df, tokenizer, stage), "bpe-chunks"
        )
        shared_df = encoded_df.select("digest", "copies")
        # Duplicate rows share a document key, so deduplicate their chunk occurrences.
        occurrences_df = salted_join(
            chunks_df, shared_df, ["digest"], "semi", "copies"
        ).distinct()
        occurrences_df = materialise(occurrences_df, "bpe-uses")

    doc_chunks_df = (
        salted_join(occurrences_df, encoded_df, ["digest"], row_count="copies")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list(F.struct("start", "length", "ids")).alias("chunks"))
    )
    candidates_df, unmatched_df = bloom_left_join(
        texts_df, doc_chunks_df, wanted=occurrences_df
    )
    joined_df = candidates_df.unionByName(unmatched_df, allowMissingColumns=True)
    return map_slices(
        joined_df.select("doc_id", "text", "chunks"),
        partial(_assemble_token_ids, tokenizer=tokenizer, round_trip=round_trip),
        f"{_ENCODED_SCHEMA}, decoded STRING" if round_trip else _ENCODED_SCHEMA,
    )


def decode(ids: Column | str, tokenizer_path: str | Path) -> Column:
    """Decode a binary column of token ids to text, including special tokens.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 bytes become U+FFFD.
    Null decodes to an empty string.
    """
    decode_udf = make_arrow_udf(
        partial(
            _decode_token_ids, tokenizer=_load_byte_level_tokenizer(tokenizer_path)
        ),
        "STRING",
    )
    return decode_udf(ids)


def repair_chunk_boundaries(
    texts: Ragged, ids: np.ndarray, boundaries: np.ndarray, tokenizer: TokenizerFile
) -> Ragged:
    """Turn ids that were encoded piece by piece into the ids of the whole texts.

    ``joins`` are the sorted byte positions at which pieces meet inside a text. The words around
    each join are encoded again. If the first or last token of such a window disagrees with the one
    that was there, the join's influence may reach further, and the window is doubled.
    """
    token_lengths = tokenizer.spellings().lengths
    token_offsets = lengths_to_offsets(token_lengths[ids])
    if len(boundaries):
        word_bounds = find_word_boundaries(texts)
        word_bounds = word_bounds[np.isin(word_bounds, token_offsets, kind="table")]
        radius = np.ones(len(boundaries), np.int64)
        while True:
            starts, ends, window_indices = _boundary_windows(
                texts, word_bounds, boundaries, radius
            )
            patches = tokenizer.encode(texts.spans(starts, ends))
            start_idx = np.searchsorted(token_offsets, starts)
            end_idx = np.searchsorted(token_offsets, ends)
            rows = texts.rows_at(starts)
            first_ids, last_ids = patches.values[
                [patches.offsets[:-1], patches.offsets[1:] - 1]
            ]
            converged = (starts == texts.offsets[rows]) | (first_ids == ids[start_idx])
            converged &= (ends == texts.offsets[rows + 1]) | (
                last_ids == ids[end_idx - 1]
            )
            if converged.all():
                break
            radius[~converged[window_indices]] *= 2
        unchanged_ids = np.delete(ids, index_ranges(start_idx, end_idx - start_idx))
        insert_idx = start_idx - lengths_to_offsets(end_idx - start_idx)[:-1]
        ids = np.insert(
            unchanged_ids, np.repeat(insert_idx, patches.lengths), patches.values
        )
        token_offsets = lengths_to_offsets(token_lengths[ids])
    return Ragged(ids, np.searchsorted(token_offsets, texts.offsets))


def _boundary_windows(
    texts: Ragged, word_bounds: np.ndarray, boundaries: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build windows extending ``radius`` word boundaries to either side of each chunk boundary.

    Overlapping or adjacent windows within a text are merged. Returns the window start and end
    offsets, and the window index of each chunk boundary.
    """
    rows = texts.rows_at(boundaries)
    left = word_bounds.take(
        np.searchsorted(word_bounds, boundaries, "left") - radius, mode="clip"
    )
    right = word_bounds.take(
        np.searchsorted(word_bounds, boundaries, "right") + radius - 1, mode="clip"
    )
    starts = np.minimum.accumulate(np.maximum(left, texts.offsets[rows])[::-1])[::-1]
    ends = np.maximum.accumulate(np.minimum(right, texts.offsets[rows + 1]))
    disjoint = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return (
        starts[np.append(True, disjoint)],
        ends[np.append(disjoint, True)],
        lengths_to_offsets(disjoint),
    )


def _load_byte_level_tokenizer(path: str | Path) -> TokenizerFile:
    tokenizer = TokenizerFile.read(path)
    if not tokenizer.byte_level:
        raise ValueError(
            f"{path} isn't a byte-level BPE tokenizer that leaves texts unchanged"
        )
    return tokenizer


def _hash_chunks(batch: pa.RecordBatch, window: int) -> list:
    texts = Ragged.from_arrow(batch["text"])
    starts, ends = chunk_bounds(texts, window)
    meets_min_size = ends - starts >= _MIN_CHUNK_BYTES
    starts, ends = starts[meets_min_size], ends[meets_min_size]
    data = texts.values.tobytes()
    digests = [
        xxhash.xxh3_128_digest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    rows = texts.rows_at(starts)
    keys = (batch[name].take(rows) for name in DOC_KEY)
    return [digests, *keys, starts - texts.offsets[rows], ends - starts]


def _encode_shared_chunks(
    chunks_df: DataFrame, docs_df: DataFrame, tokenizer: TokenizerFile, stage: Stage
) -> DataFrame:
    """Encode each duplicated chunk once, using the text of its first occurrence."""
    counts_df = chunks_df.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*DOC_KEY, "start", "length")).alias("first"),
    )
    shared_df = stage(
        counts_df.filter("copies > 1").select("digest", "copies", "first.*")
    )
    chunk = F.substring("text", F.col("start") + 1, F.col("length"))

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = tokenizer.encode(Ragged.from_arrow(batch["chunk"]))
        return [batch["digest"], batch["copies"], ids.to_arrow()]

    return map_slices(
        with_text(shared_df, docs_df).select("digest", "copies", chunk.alias("chunk")),
        encode_batch,
        "digest BINARY, copies BIGINT, ids BINARY",
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, tokenizer: TokenizerFile, round_trip: bool
) -> list:
    """Encode the spans between shared chunks, merge all ids in order and repair the boundaries."""
    texts = Ragged.from_arrow(batch["text"])
    chunks = batch["chunks"].flatten()
    counts = pc.list_value_length(batch["chunks"]).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts)), counts)
    lengths = chunks.field("length").to_numpy()
    starts = texts.offsets[rows] + chunks.field("start").to_numpy()

    boundaries = sorted_distinct(
        np.concatenate([texts.offsets, starts, starts + lengths])
    )
    segments = Ragged(texts.values, boundaries).to_arrow()
    shared_idx = np.searchsorted(boundaries, starts)
    unshared_idx = np.delete(np.arange(len(segments)), shared_idx)
    new_ids = tokenizer.encode(
        Ragged.from_arrow(segments.take(unshared_idx))
    ).to_arrow()
    segment_tokens = pa.concat_arrays([new_ids, chunks.field("ids").cast(new_ids.type)])
    ordered_ids = Ragged.from_arrow(
        segment_tokens.take(np.argsort(np.append(unshared_idx, shared_idx))),
        TOKEN_ID_DTYPE,
    )

    ids = repair_chunk_boundaries(
        texts, ordered_ids.values, np.setdiff1d(boundaries, texts.offsets), tokenizer
    )
    columns = [
        batch["doc_id"],
        ids.to_arrow(),
        ids.lengths,
        np.bincount(rows, lengths, len(texts)),
    ]
    return (
        [*columns, _decode_token_ids(ids.to_arrow(), tokenizer)]
        if round_trip
        else columns
    )


def _decode_token_ids(column: pa.Array, tokenizer: TokenizerFile) -> list[str]:
    ids = Ragged.from_arrow(column, TOKEN_ID_DTYPE)
    vocab = tokenizer.spellings()
    masked_ids = pa.array(ids.values, mask=ids.values >= len(vocab))
    tokens = Ragged.from_arrow(vocab.to_arrow().take(masked_ids))
    texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
    return [text.tobytes().decode(errors="replace") for text in texts]
