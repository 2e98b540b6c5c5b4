"""Cached token counting, so that each distinct text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. Duplicate entries appended by a rerun are harmless because they hold the same
count.
"""

import hashlib
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.llm.arrays import Ragged
from tillsight.llm.batches import map_slices
from tillsight.llm.documents import DOC_KEY, select_keyed_texts, with_text
from tillsight.llm.tokenizer import TokenizerFile
from tillsight.llm.workspace import workspace
from tillsight.operators.skew import salted_join
from tillsight.sources.storage import (
    join_path,
    empty_table,
    exists,
    materialise,
    read_parquet_table,
)

_CACHE_ENTRY_SCHEMA = "content_digest BINARY, n_tokens BIGINT"
_DIGEST_SCHEMA = (
    "doc BIGINT, version BIGINT, doc_id BIGINT, n_bytes BIGINT, content_digest BINARY"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, cache_dir: str
) -> DataFrame:
    """Count tokens per document, encoding only the distinct texts that are not already cached.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``was_cached``, which is true if an earlier run stored the count. Other columns are ignored,
    null ids are preserved, and null texts are treated as empty. Texts are never truncated.
    ``cache_dir`` need not exist, and supports only one writer at a time per tokenizer.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    partition_dir = join_path(cache_dir, f"tokenizer_digest={tokenizer.digest}")
    texts = select_keyed_texts(docs)
    with workspace(spark, "token-counts") as stage:
        hashed = stage(
            map_slices(
                texts, partial(_compute_digests, tokenizer=tokenizer), _DIGEST_SCHEMA
            )
        )
        distinct_digests = hashed.groupBy("content_digest").agg(
            F.count("*").alias("copies"), F.min(F.struct(*DOC_KEY)).alias("first")
        )
        cache_entries = _read_cache_entries(spark, partition_dir)
        cache_lookup = stage(
            distinct_digests.join(cache_entries, "content_digest", "left")
        )
        counts = cache_lookup.filter("n_tokens IS NOT NULL").select(
            "content_digest", "n_tokens", "copies", F.lit(True).alias("was_cached")
        )
        misses = cache_lookup.filter("n_tokens IS NULL").select(
            "content_digest", "copies", "first.*"
        )
        if not misses.isEmpty():
            new_counts = stage(
                _tokenize_cache_misses(with_text(misses, docs), tokenizer)
            )
            new_counts.drop("copies").write.mode("append").parquet(partition_dir)
            counts = counts.unionByName(
                new_counts.withColumn("was_cached", F.lit(False))
            )
        joined = salted_join(hashed, counts, ["content_digest"], row_count="copies")
        result = joined.select("doc_id", "n_bytes", "n_tokens", "was_cached")
        return materialise(result, "token-counts")


def normalise(text: bytes, tokenizer: TokenizerFile) -> bytes:
    """Normalise whitespace and case where the tokenizer ignores them, to raise the cache hit rate.

    Case is preserved if it could affect tokenization: when the text contains a special token, or a
    combining mark (lead byte 0xCC or 0xCD), which composes with some letters in only one case.
    """
    if tokenizer.ignores_spacing:
        text = b" ".join(text.split())
    if tokenizer.ignores_case:
        lowercased = text.lower()
        case_sensitive_markers = (b"\xcc", b"\xcd", *tokenizer.special_strings)
        if not any(marker.lower() in lowercased for marker in case_sensitive_markers):
            return lowercased
    return text


def _read_cache_entries(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType.fromDDL(_CACHE_ENTRY_SCHEMA)
    if not exists(spark, path):
        return empty_table(spark, schema)
    return read_parquet_table(spark, path, schema).dropDuplicates(["content_digest"])


def _compute_digests(batch: pa.RecordBatch, tokenizer: TokenizerFile) -> list:
    texts = Ragged.from_arrow(batch["text"])
    digests = [
        hashlib.sha256(normalise(text.tobytes(), tokenizer)).digest() for text in texts
    ]
    return [batch["doc"], batch["version"], batch["doc_id"], texts.lengths, digests]


def _tokenize_cache_misses(misses: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> list:
        token_ids = tokenizer.encode(Ragged.from_arrow(batch["text"]))
        return [batch["content_digest"], token_ids.lengths, batch["copies"]]

    return map_slices(
        misses, count_batch_tokens, f"{_CACHE_ENTRY_SCHEMA}, copies BIGINT"
    )
