"""Document keys, and joins that attach results to documents without shuffling the whole corpus.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Ids may be null
or duplicated, so documents use a composite key of the id and a hash of the text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.skew import salted_join

DOC_KEY = ["doc", "version"]
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

# The Bloom filter is capped at 8 MB for any number of keys, split into Spark's fixed-size bitmaps.
_BITMAP_BITS = 32_768
_FILTER_BITS = 2000 * _BITMAP_BITS


class BloomSplit(NamedTuple):
    """Rows split by a Bloom filter into possible matches and definite non-matches."""

    likely: DataFrame
    others: DataFrame


def sanitise_text(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Add the key columns ``doc`` and ``version``, nesting all input columns in the struct ``row``.

    Nesting avoids name collisions with an operator's own columns. Rows with the same ``doc_id`` and
    ``text`` share a key. The key also defines the sort order: by id, then by hash.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")).alias("version"),
        F.struct("*").alias("row"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns, ``doc_id`` and the full sanitised ``text``."""
    doc_id = F.col("row.doc_id").cast("long").alias("doc_id")
    return with_doc_key(docs).select(
        *DOC_KEY, doc_id, sanitise_text("row.text").alias("text")
    )


def split_by_bloom_filter(keyed_df: DataFrame, wanted: DataFrame) -> BloomSplit:
    """Split ``keyed_df``, without shuffling it, using a Bloom filter of the keys in ``wanted``.

    Only the possible matches need to be joined with those keys. The broadcast filter has a fixed
    maximum size. Beyond tens of millions of keys its false positive rate climbs, until the join
    shuffles every row, as it would without the filter.
    """
    bit_position = F.pmod(F.xxhash64(*DOC_KEY), F.lit(_FILTER_BITS)).cast("int")
    bitmap_index = F.floor(bit_position / _BITMAP_BITS).alias("filter_part")
    bit_offset = bit_position % _BITMAP_BITS
    bloom = wanted.groupBy(bitmap_index).agg(
        F.bitmap_construct_agg(bit_offset).alias("filter_bits")
    )
    joined = keyed_df.select("*", bitmap_index).join(
        F.broadcast(bloom), "filter_part", "left"
    )
    byte = F.conv(
        F.hex(F.substring("filter_bits", F.shiftright(bit_offset, 3) + 1, 1)), 16, 10
    )
    is_set = F.bit_get(byte.cast("int"), bit_offset % 8).eqNullSafe(1)
    return BloomSplit(
        *(
            joined.filter(condition).select(keyed_df.columns)
            for condition in (is_set, ~is_set)
        )
    )


def bloom_left_join(
    keyed_df: DataFrame, lookup_df: DataFrame, wanted: DataFrame | None = None
) -> BloomSplit:
    """Left-join ``lookup_df`` (one row per key) to the rows that pass a Bloom filter of its keys.

    The remaining rows are not shuffled, and hot keys are salted. If ``lookup_df`` is expensive to
    compute, pass a materialised table of its keys as ``wanted``.
    """
    candidates, unmatched = split_by_bloom_filter(
        keyed_df, lookup_df if wanted is None else wanted
    )
    return BloomSplit(salted_join(candidates, lookup_df, DOC_KEY, "left"), unmatched)


def with_text(keyed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's binary ``text`` to ``keyed_df``, deduplicating documents by key."""
    candidate_docs = split_by_bloom_filter(with_doc_key(docs), keyed_df).likely
    texts = candidate_docs.select(
        *DOC_KEY, sanitise_text("row.text").cast("binary").alias("text")
    )
    return keyed_df.join(texts.dropDuplicates(DOC_KEY), DOC_KEY)
