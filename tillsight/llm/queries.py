"""Queries that run each operator on a full table with its production settings.

The data directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
Unless a path is given, tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR``
environment variable.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bpe import encode_documents
from tillsight.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillsight.llm.neighbours import nearest_neighbours
from tillsight.llm.packing import split_into_pieces, pack_pieces
from tillsight.llm.passages import remove_repeated_passages
from tillsight.llm.pseudonyms import pseudonymise
from tillsight.llm.sharding import MAX_SHARD_BYTES, document_bytes, write_shards
from tillsight.llm.token_counts import count_tokens
from tillsight.llm.top_k import quantise, top_inner_products
from tillsight.llm.toxicity import ToxicityModel, train_toxicity
from tillsight.sources.storage import join_path, new_scratch_path

logger = logging.getLogger(__name__)

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
CONTEXT_LIMIT = 2048
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillsight.pseudonyms.secret"
_DEMO_KEY = "a published key, for trial runs only"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents, holding out one third for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    removed_bytes = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_spans").alias("n_removed_passages"),
        removed_bytes.cast("long").alias("removed_bytes"),
        "removed_spans",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of its token ids and decoded text."""
    path = tokenizer_path or _shared_tokenizer_path(BYTE_TOKENIZER)
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit.

    Pass ``cache_dir`` to reuse counts across runs; otherwise a new cache is created.
    """
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path or _shared_tokenizer_path(WORD_TOKENIZER),
        cache_dir or new_scratch_path(spark, "token-count-cache"),
    )
    over_limit = F.col("n_tokens") > CONTEXT_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal identifiers in every document with format-preserving pseudonyms."""
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, falling back to a public demo key for trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        logger.warning(
            "%s isn't set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (_DEMO_KEY if key is None else key).encode()


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, output_dir or new_scratch_path(spark, "document-shards"), max_bytes
    )
    prefix = F.substr(F.bin("shard_id"), F.lit(2)).alias("hash_prefix")
    return sharded.select(
        "doc_id", "shard_id", prefix, document_bytes().alias("n_bytes"), "page"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences. Returns one row per piece, without token ids."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into pieces no longer than one training sequence."""
    path = tokenizer_path or _shared_tokenizer_path(BYTE_TOKENIZER)
    return split_into_pieces(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for each vector whose id is divisible by 20.

    Vectors are quantised in steps of 1/64.
    """
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _shared_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name
