"""Passage-level deduplication: remove passages that already occur earlier in the corpus.

Texts are split into content-defined chunks. Each passage has one anchor chunk, determined by its
own words. A chunk's context is the span of all passages it anchors. Chunks are deduplicated by hash:

1. A unique chunk anchors no duplicate passages. This covers most of a corpus.
2. A chunk that repeats with the same context is removed along with that context. This covers most
   of a duplicated region.
3. A chunk that repeats with different contexts is near the boundary of a duplicated region, or is a
   common phrase. Only these chunks have their passages hashed individually, once per distinct context.

There are no pairwise comparisons, so the cost is linear in the number of copies of a passage.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import Ragged, index_ranges
from tillsight.llm.batches import make_arrow_udf, map_slices
from tillsight.llm.chunking import MIN_PASSAGE_WORDS, find_anchors, word_spans
from tillsight.llm.documents import (
    DOC_KEY,
    with_doc_key,
    select_keyed_texts,
    sanitise_text,
    bloom_left_join,
    with_text,
)
from tillsight.llm.workspace import Stage, workspace
from tillsight.operators.skew import salted_join
from tillsight.sources.storage import materialise

# A span is identified by the hash of its anchor chunk and the hash of its content.
_DIGEST_COLUMNS = ["chunk", "content"]
_LOCATION_COLUMNS = [*DOC_KEY, "start", "end"]
_HASHED_SPAN_SCHEMA = (
    "chunk BIGINT, content BIGINT, doc BIGINT, version BIGINT, start INT, end INT"
)
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    Occurrences are ordered by ``doc_id``, then by position in the text. Passages are compared for
    byte equality using two 64-bit hashes. The result is equivalent to checking every window of
    ``min_words`` words against all earlier windows.

    Returns every row with the deduplicated ``text`` and ``removed_spans``: the byte ranges removed
    from the original text, each including the whitespace on one side. An existing ``removed_spans``
    column is overwritten; other columns pass through. Null and empty texts are unchanged, and a
    fully duplicated text becomes empty. Rows with the same id and text count as one document and
    get the same result. Texts that share an id are ordered by hash, and null ids sort last.
    """
    if min_words < MIN_PASSAGE_WORDS:
        raise ValueError(
            f"Passages need at least {MIN_PASSAGE_WORDS} words to hold whole chunks"
        )
    candidates, unmatched = bloom_left_join(
        with_doc_key(docs), _find_repeats(docs, min_words)
    )
    strip_udf = make_arrow_udf(
        _strip_repeats, f"STRUCT<text: STRING, spans: {_SPANS_TYPE}>"
    )
    stripped = candidates.select(
        "row", strip_udf(sanitise_text("row.text"), "repeats").alias("cut")
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField(
            "removed_spans", F.coalesce("cut.spans", F.array().cast(_SPANS_TYPE))
        )
    )
    combined = stripped.unionByName(unmatched.select("row"), allowMissingColumns=True)
    return combined.select(row.alias("row")).select("row.*")


def _find_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Materialise document keys with their ``repeats``: duplicate byte ranges, which may overlap."""
    hash_contexts = partial(_hash_contexts, min_words=min_words)
    hash_passages = partial(_hash_passages, min_words=min_words)
    with workspace(docs.sparkSession, "passages") as stage:
        contexts = stage(
            map_slices(select_keyed_texts(docs), hash_contexts, _HASHED_SPAN_SCHEMA)
        )
        candidate_contexts = stage(_filter_shared_chunks(contexts, stage))
        distinct_contexts = stage(_get_first_occurrences(candidate_contexts))

        boundary_contexts = _filter_shared_chunks(
            distinct_contexts.select("chunk", "first.*"), stage
        )
        context_list = F.collect_list(F.struct("chunk", "start", "end")).alias(
            "contexts"
        )
        doc_contexts = stage(boundary_contexts.groupBy(*DOC_KEY).agg(context_list))
        passages = stage(
            map_slices(
                with_text(doc_contexts, docs), hash_passages, _HASHED_SPAN_SCHEMA
            )
        )

        context_repeats = _get_later_occurrences(
            candidate_contexts, distinct_contexts.filter("copies > 1")
        )
        passage_repeats = _get_later_occurrences(
            passages, stage(_get_first_occurrences(passages).filter("copies > 1"))
        )
        repeats = F.collect_set(F.struct("start", "end")).alias("repeats")
        return materialise(
            context_repeats.union(passage_repeats).groupBy(*DOC_KEY).agg(repeats),
            "repeats",
        )


def _filter_shared_chunks(spans: DataFrame, stage: Stage) -> DataFrame:
    """Keep rows whose ``chunk`` hash occurs more than once."""
    shared_chunks = stage(spans.groupBy("chunk").count().filter("count > 1"))
    return salted_join(spans, shared_chunks, ["chunk"], "semi", row_count="count")


def _get_first_occurrences(spans: DataFrame) -> DataFrame:
    """Return one row per distinct span, with its ``first`` location and number of ``copies``."""
    return spans.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )


def _get_later_occurrences(spans: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    joined = salted_join(
        spans, first_occurrences, _DIGEST_COLUMNS, row_count="copies", stored=True
    )
    return joined.filter(F.struct(*_LOCATION_COLUMNS) != F.col("first")).select(
        _LOCATION_COLUMNS
    )


def _hash_contexts(batch: pa.RecordBatch, min_words: int) -> list:
    """Emit one hashed span for the context of each anchor chunk."""
    texts = Ragged.from_arrow(batch["text"])
    chunks, contexts = find_anchors(texts, min_words)
    return [_hash_spans(texts, *chunks), *_build_span_columns(batch, texts, *contexts)]


def _hash_passages(batch: pa.RecordBatch, min_words: int) -> list:
    """Emit one hashed span per passage in each row's ``contexts``."""
    texts = Ragged.from_arrow(batch["text"])
    contexts = batch["contexts"]
    chunks, starts, ends = (field.to_numpy() for field in contexts.flatten().flatten())
    text_offsets = np.repeat(
        texts.offsets[:-1], pc.list_value_length(contexts).to_numpy()
    )
    word_starts, word_ends = word_spans(texts)
    context_first_words = np.searchsorted(word_starts, text_offsets + starts)
    counts = (
        np.searchsorted(word_starts, text_offsets + ends)
        - context_first_words
        - min_words
        + 1
    )
    passage_first_words = index_ranges(context_first_words, counts)
    passages = (
        word_starts[passage_first_words],
        word_ends[passage_first_words + min_words - 1],
    )
    return [np.repeat(chunks, counts), *_build_span_columns(batch, texts, *passages)]


def _build_span_columns(
    batch: pa.RecordBatch, texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> list:
    rows = texts.rows_at(starts)
    keys = (batch[name].take(rows) for name in DOC_KEY)
    text_offsets = texts.offsets[rows]
    return [
        _hash_spans(texts, starts, ends),
        *keys,
        starts - text_offsets,
        ends - text_offsets,
    ]


def _hash_spans(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    data = texts.values.tobytes()
    hashes = (
        xxhash.xxh3_64_intdigest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _strip_repeats(texts: pa.Array, repeats: pa.Array) -> list[dict | None]:
    """Return each deduplicated text with its removed spans, or null if it has no duplicates."""
    results = []
    for text, spans in zip(Ragged.from_arrow(texts), repeats):
        if not spans.is_valid:
            results.append(None)
            continue
        mask = _removal_mask(
            text, *(field.to_numpy() for field in spans.values.flatten())
        )
        stripped_text = text[~mask].tobytes().decode()
        results.append(
            {"text": stripped_text, "spans": list(zip(*_mask_to_ranges(mask)))}
        )
    return results


def _removal_mask(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build a byte mask of the word runs covered by the ranges, plus one whitespace gap per run."""
    word_starts, word_ends = word_spans(Ragged(text, np.array([0, len(text)])))
    start_counts, end_counts = (
        np.bincount(
            np.searchsorted(word_starts, offsets), minlength=len(word_starts) + 1
        )
        for offsets in (starts, ends)
    )
    is_duplicate = np.cumsum(start_counts - end_counts)[:-1] > 0

    gap_starts = np.append(0, word_ends)
    gap_ends = np.append(word_starts, len(text))
    mask = np.zeros(len(text), dtype=bool)
    for start, stop in zip(*_mask_to_ranges(is_duplicate)):
        mask[gap_starts[start] : gap_ends[stop]] = True
        if start > 0 and stop < len(is_duplicate):
            # Keep one separator between the surrounding words, preferring one with a line break.
            gap = (
                stop if ord("\n") in text[gap_starts[stop] : gap_ends[stop]] else start
            )
            mask[gap_starts[gap] : gap_ends[gap]] = False
    return mask


def _mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
