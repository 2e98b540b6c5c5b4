"""Track which input files have been ingested into a table.

Row timestamps can't serve as a watermark: a row may arrive in a new file long after it was first
loaded. Instead, each run records new files in a manifest, as a numbered batch (``delivery``),
before loading them.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.versioned import VersionedTable


class FileBatch(NamedTuple):
    """Files to load together. ``starts_over`` marks a full refresh, not an incremental load."""

    number: int
    files: Sequence[str]
    starts_over: bool


def list_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """List each file's ``path``, ``length`` and ``modified`` time without opening it."""
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.select(
        "path", "length", F.unix_micros("modificationTime").alias("modified")
    )


def iter_file_batches(
    listing: DataFrame, path: str, only_whole: bool = False
) -> Iterator[FileBatch]:
    """Yield the batches to load, in order, given an input listing from :func:`list_files`.

    The last batch in the manifest at ``path`` is replayed in case its run was interrupted; a
    versioned table skips it if already committed. A modified or deleted file, e.g. after
    compaction, triggers a full refresh. With ``only_whole``, a new file also triggers one.
    """
    manifest = VersionedTable(listing.sparkSession, path)
    batch_number = manifest.version()
    full_refresh = True
    if batch_number:
        known_files = manifest.read().select(listing.columns)
        has_new_files = not listing.subtract(known_files).isEmpty()
        full_refresh = (only_whole and has_new_files) or not known_files.subtract(
            listing
        ).isEmpty()
        if not full_refresh:
            yield _get_file_batch(manifest, batch_number - 1)
            if not has_new_files:
                return
            listing = listing.subtract(known_files)
    files = listing.withColumns(
        {"delivery": F.lit(batch_number), "starts_over": F.lit(full_refresh)}
    )
    (manifest.replace if full_refresh else manifest.revise)(
        f"delivery-{batch_number}", files
    )
    yield _get_file_batch(manifest, batch_number)


def _get_file_batch(manifest: VersionedTable, batch_number: int) -> FileBatch:
    files = (
        manifest.read()
        .filter(F.col("delivery") == batch_number)
        .select("path", "starts_over")
        .collect()
    )
    return FileBatch(
        batch_number,
        [file.path for file in files],
        all(file.starts_over for file in files),
    )
