"""Partition a corpus into size-limited shards using extendible hashing.

A shard holds the documents whose hash starts with its prefix. All documents start in one bucket
with an empty prefix, and a bucket is split on the next bit only if it exceeds the limit. As a corpus
grows, shards either keep their prefix or split, so no document moves between existing shards.

A shard id is a leading 1 bit followed by the prefix: shard 1 splits into 2 and 3, and 3 into 6 and 7.
Rows with the same id and text have the same hash and cannot be split. If they alone exceed the
limit, their shard is written as overflow pages, each a file within the limit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.workspace import Stage, workspace
from tillsight.sources.storage import join_path, materialise, write_table

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 60

# Each pass over the document sizes resolves splits for this many additional hash bits.
_BITS_PER_PASS = 12
# Broadcast the directory index up to this many entries; larger indexes use a shuffle join.
_MAX_BROADCAST_ENTRIES = 1_000_000
_MAX_WRITE_TASKS = 100_000


def document_hash() -> Column:
    """Hash id and text together to avoid skew from duplicate texts or duplicate ids."""
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long"), "text"), 64 - HASH_BITS
    )


def document_bytes() -> Column:
    """Return the size counted towards the shard limit: the text's UTF-8 byte length, or 0 if null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def build_directory(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty shard: ``shard_id``, ``depth``, ``n_documents``, ``n_bytes``.

    A single document, or a group of rows with the same id and text, cannot be split by hash. If it
    exceeds ``max_bytes``, it gets a dedicated shard that is flagged ``oversized`` and spans
    ``n_pages`` files of up to ``page_rows`` rows. Null ids and texts are hashed like any other
    value, and an empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be able to hold at least one byte")
    sizes = docs.select(
        document_hash().alias("hash"), document_bytes().alias("n_bytes")
    )
    with workspace(docs.sparkSession, "shards") as stage:
        pending, shards = stage(sizes), []
        for depth in range(0, HASH_BITS, _BITS_PER_PASS):
            buckets = stage(_split_buckets(pending, depth, max_bytes))
            shards.append(buckets.filter("NOT must_split"))
            end_depth = depth + _BITS_PER_PASS
            buckets_to_split = buckets.filter(
                F.col("must_split") & (F.col("depth") == end_depth)
            )
            if buckets_to_split.isEmpty():
                break
            in_bucket = _bucket_id(F.col("hash"), F.lit(end_depth)) == F.col("shard_id")
            pending = pending.join(
                buckets_to_split.select("shard_id"), in_bucket, "semi"
            )
        directory = reduce(DataFrame.union, shards).drop("must_split")
        oversized = (F.col("n_bytes") > max_bytes).alias("oversized")
        page_rows = _rows_per_page(max_bytes).alias("page_rows")
        n_pages = F.ceil(F.col("n_documents") / page_rows).alias("n_pages")
        return materialise(
            directory.select("*", oversized, n_pages, page_rows), "shard-directory"
        )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add or overwrite ``shard_id``. The directory must have been built from the same documents."""
    return _flatten_row_struct(_join_shard_directory(docs, directory), "shard_id")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard and page under ``path/shards``, then write ``path/directory``.

    All rows and columns are written, then read back and returned. Existing ``shard_id`` and ``page``
    columns are overwritten. ``page`` is 0 unless a shard of duplicate rows overflows, so only a
    single-document file can exceed ``max_bytes``. Fails rather than overwriting existing shards.
    """
    directory = build_directory(docs, max_bytes)
    with workspace(docs.sparkSession, "pages") as stage:
        paged = _flatten_row_struct(
            _with_pages(docs, directory, stage), "shard_id", "page"
        )
        # Shards at the same depth have consecutive ids, so each task writes one file, rarely a few.
        n_tasks = min(directory.agg(F.sum("n_pages")).first()[0] or 1, _MAX_WRITE_TASKS)
        partition_id = ((F.col("shard_id") + F.col("page")) % n_tasks).cast("int")
        writer = paged.repartitionById(n_tasks, partition_id).write.partitionBy(
            "shard_id", "page"
        )
        writer.parquet(join_path(path, "shards"))
    write_table(directory, join_path(path, "directory"))
    return docs.sparkSession.read.schema(paged.schema).parquet(
        join_path(path, "shards")
    )


def _join_shard_directory(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with its ``shard_id``, ``n_pages`` and ``page_rows``.

    The directory is indexed by the leading bits of the hash, and a shard with a shorter prefix
    spans several entries. The index averages at most four entries per shard, so a few very deep
    shards don't inflate it: they share an entry and are disambiguated by their remaining bits.
    """
    n_shards, max_depth = directory.agg(F.count("*"), F.max("depth")).first()
    index_bits = min(max_depth or 0, n_shards.bit_length() + 1)
    pad_bits = F.greatest(index_bits - F.col("depth"), F.lit(0))
    excess_bits = F.greatest(F.col("depth") - index_bits, F.lit(0))
    prefix = F.call_function("shiftright", F.col("shard_id"), excess_bits)
    start, stop = (
        F.call_function("shiftleft", bound, pad_bits) for bound in (prefix, prefix + 1)
    )
    entry = F.explode(F.sequence(start, stop - 1)).alias("entry")
    index = directory.select("shard_id", "depth", "n_pages", "page_rows", entry)
    if (1 << index_bits) + n_shards <= _MAX_BROADCAST_ENTRIES:
        index = F.broadcast(index)

    hashed = docs.select(F.struct("*").alias("row"), document_hash().alias("hash"))
    join_condition = (
        _bucket_id(F.col("hash"), F.lit(index_bits)) == F.col("entry")
    ) & (_bucket_id(F.col("hash"), F.col("depth")) == F.col("shard_id"))
    return hashed.join(index, join_condition, "left").select(
        "row", "shard_id", "n_pages", "page_rows"
    )


def _flatten_row_struct(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or overwriting ``extra_columns``."""
    row = reduce(
        lambda acc, name: acc.withField(name, F.col(name)), extra_columns, F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def _rows_per_page(max_bytes: int) -> Column:
    """Compute rows per page for a directory entry. All rows in an oversized shard are the same size."""
    row_bytes = F.call_function("div", F.col("n_bytes"), F.col("n_documents"))
    max_rows = F.greatest(F.call_function("div", F.lit(max_bytes), row_bytes), F.lit(1))
    return F.when(F.col("n_bytes") > max_bytes, max_rows).otherwise(
        F.col("n_documents")
    )


def _with_pages(docs: DataFrame, directory: DataFrame, stage: Stage) -> DataFrame:
    """Return each document as a ``row`` struct with its ``shard_id`` and ``page``.

    Rows of an overflowing shard are ranked within their input partitions, so only the
    per-partition counts are shuffled to a single task.
    """
    assigned = _join_shard_directory(docs, directory)
    first_page = F.lit(0).alias("page")
    if directory.filter("n_pages > 1").isEmpty():
        return assigned.select("row", "shard_id", first_page)
    position_columns = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    overflow = stage(assigned.filter("n_pages > 1").withColumns(position_columns))
    running_total = F.sum("count").over(Window.partitionBy("shard_id").orderBy("part"))
    partition_counts = (
        overflow.groupBy("shard_id", "part").count().withColumn("so_far", running_total)
    )
    rank = F.row_number().over(Window.partitionBy("shard_id", "part").orderBy("serial"))
    page = F.call_function("div", F.col("so_far") - rank, F.col("page_rows")).cast(
        "int"
    )
    paged = overflow.join(partition_counts, ["shard_id", "part"]).select(
        "row", "shard_id", page.alias("page")
    )
    return paged.union(
        assigned.filter("n_pages = 1").select("row", "shard_id", first_page)
    )


def _bucket_id(hashes: Column, depth: Column) -> Column:
    """Return the bucket id for each hash at the given depth."""
    return F.call_function("shiftright", hashes + (1 << HASH_BITS), HASH_BITS - depth)


def _split_buckets(sizes: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Split oversized buckets at ``depth`` by up to ``_BITS_PER_PASS`` additional hash bits."""
    end_depth = depth + _BITS_PER_PASS
    leaf_buckets = sizes.groupBy(_bucket_id(F.col("hash"), F.lit(end_depth))).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    depths = F.sequence(F.lit(depth + 1 if depth else 0), F.lit(end_depth))
    buckets = (
        leaf_buckets.withColumn("depth", F.explode(depths))
        .groupBy(_bucket_id(F.col("low"), F.col("depth")).alias("shard_id"), "depth")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    sibling_window = Window.partitionBy(F.shiftright("shard_id", 1))
    parent_split = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    must_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    return (
        buckets.withColumns({"reached": parent_split | (F.col("depth") == 0)})
        .filter("reached")
        .select(
            "shard_id",
            "depth",
            "n_documents",
            "n_bytes",
            must_split.alias("must_split"),
        )
    )
