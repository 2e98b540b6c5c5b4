"""Versioned Parquet tables with atomic, idempotent commits, one per load.

Overwriting a directory that is also being read loses the table if the job fails midway. Instead,
a load writes only new files, followed by a small manifest that lists each partition's files.
Readers use the latest manifest, so they never see a partial load. The manifest's file name
includes the load ID, so a replayed load is detected and skipped.

Concurrent writers are not supported. Files are never deleted; see
:meth:`VersionedTable.superseded_files`.
"""

import json
import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators.lookups import filter_by_keys, push_down_filter
from tillsight.sources import storage
from tillsight.sources.open_files import concurrent_file_writers

logger = logging.getLogger(__name__)

# Updating a row rewrites its whole file, so cap the number of rows per file.
MAX_FILE_ROWS = 1_000_000
# When a partition has this many small files, the next load compacts them.
MAX_SMALL_FILES = 16
_SMALL_FILE_BYTES = 1 << 20
# Rows per Parquet page. A key lookup reads whole pages.
_PAGE_ROWS = 512
_PARTITION = "part"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: its schema, and each data file's partition and size."""

    version: int
    schema: dict
    files: dict[str, tuple[int, int]]

    def files_in(self, partitions: Collection[int] | None) -> set[str]:
        """Return the files in the given partitions, or all files if ``partitions`` is None."""
        if partitions is None:
            return set(self.files)
        return {
            file
            for file, (partition, _) in self.files.items()
            if partition in partitions
        }

    def small_files(self) -> set[str]:
        return {
            file for file, (_, size) in self.files.items() if size < _SMALL_FILE_BYTES
        }

    def piled_up(self) -> set[str]:
        """Return the small files in partitions that have reached the compaction threshold."""
        file_counts = Counter(self.files[file][0] for file in self.small_files())
        to_compact = {
            partition
            for partition, count in file_counts.items()
            if count >= MAX_SMALL_FILES
        }
        return self.small_files() & self.files_in(to_compact)


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by an integer column expression.

    Files are sorted by the first column in ``keys``, so selective lookups on that column can
    skip the rest of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        keys: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._manifests = storage.join_path(path, "versions")
        self._partition_by = partition_by
        self._keys = list(keys)

    def version(self) -> int:
        """Return the number of committed loads, which is also the next load's number."""
        name = storage.find_last_name(self._spark, self._manifests, "*.json")
        return int(name.partition("@")[0]) if name else 0

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"A load id has only letters, digits, '_', '.' and '-': {load_id!r}"
            )
        return bool(
            storage.list_names(self._spark, self._manifests, f"*@{load_id}.json")
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version. Files outside the given partitions are pruned without listing."""
        manifest = self._current()
        return self._read(manifest, manifest.files_in(partitions))

    def written_by(self, load_id: str) -> DataFrame:
        """Read the current version's files that were written by the given load."""
        manifest = self._current()
        return self._read(
            manifest, [f for f in manifest.files if f.startswith(f"data/{load_id}@")]
        )

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        partitions = {partition for partition, _ in self._current().files.values()}
        if partitions and self._partition_by is not None:
            partitions &= {
                row[0] for row in df.select(self._partition_by).distinct().collect()
            }
        return sorted(partitions)

    def look_up(
        self,
        wanted: DataFrame,
        keys: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``wanted`` on ``keys``, each with its source ``file``.

        Scans only the given partitions, by default those that the rows of ``wanted`` belong to.
        """
        stored = self.read(
            self.touched_by(wanted) if partitions is None else partitions
        )
        # The file metadata column is unavailable when there are no input files.
        path = F.col("_metadata.file_path") if stored.inputFiles() else F.lit("")
        with_file = stored.withColumn(
            "file", F.regexp_extract(path, r".*/(data/.*)", 1)
        )
        return filter_by_keys(
            push_down_filter(with_file, wanted, self._keys[0]), wanted, keys
        )

    def replace(
        self, load_id: str, df: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        if not self.has(load_id):
            base_manifest = self._current()
            self._commit(load_id, base_manifest, base_manifest.files_in(partitions), df)

    def revise(
        self, load_id: str, df: DataFrame, stale_rows: DataFrame | None = None
    ) -> None:
        """Append ``df`` and delete ``stale_rows``, which must come from :meth:`look_up`.

        Rewrites only the files that contain a stale row and any small files due for compaction.
        """
        if self.has(load_id):
            return
        base_manifest = self._current()
        files_to_rewrite = base_manifest.piled_up()
        if stale_rows is not None:
            files_to_rewrite |= {
                file for (file,) in stale_rows.select("file").distinct().collect()
            }
        if files_to_rewrite:
            retained_rows = self._read(base_manifest, files_to_rewrite)
            if stale_rows is not None:
                retained_rows = filter_by_keys(
                    retained_rows, stale_rows, self._keys, "anti"
                )
            small_files = files_to_rewrite & base_manifest.small_files()
            num_tasks = len(files_to_rewrite - small_files) + math.ceil(
                len(small_files) / MAX_SMALL_FILES
            )
            df = df.unionByName(retained_rows.coalesce(num_tasks))
        self._commit(load_id, base_manifest, files_to_rewrite, df)

    def merge(
        self,
        load_id: str,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert by replacing matched rows with ``merge_fn(union of matched rows and updates)``.

        Stored rows match ``updates`` by key. In a table without keys, all rows in the affected
        partitions match. ``merge_fn`` must return at least the columns of ``updates``.
        """
        if self._keys and self.version():
            with storage.staged(
                self.look_up(updates, self._keys), "outdated"
            ) as stale_rows:
                merged = merge_fn(stale_rows.select(updates.columns).union(updates))
                self.revise(load_id, merged, stale_rows)
        else:
            partitions = self.touched_by(updates)
            self.replace(
                load_id, merge_fn(self.with_stored(updates, partitions)), partitions
            )

    def with_stored(
        self, df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Union ``df`` with any stored rows in the given partitions, projected to its columns."""
        return (
            self.read(partitions).select(*df.columns).union(df)
            if self.version()
            else df
        )

    def superseded_files(self) -> list[str]:
        """List the files referenced only by older versions, for a retention policy to remove."""
        manifest = self._current()
        names = storage.list_names(self._spark, self._manifests, "*.json")[
            : manifest.version
        ]
        all_files = {file for name in names for file in self._read_manifest(name).files}
        return [
            storage.join_path(self._path, file)
            for file in sorted(all_files - set(manifest.files))
        ]

    def _read(self, manifest: _Manifest, files: Collection[str]) -> DataFrame:
        if not manifest.version:
            raise FileNotFoundError(f"Nothing has been loaded into {self._path}")
        schema = StructType.fromJson(manifest.schema)
        if not files:
            return storage.empty_table(self._spark, schema)
        paths = (storage.join_path(self._path, file) for file in sorted(files))
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        load_id: str,
        base_manifest: _Manifest,
        removed_files: set[str],
        df: DataFrame,
    ) -> None:
        files = {
            file: metadata
            for file, metadata in base_manifest.files.items()
            if file not in removed_files
        }
        files |= self._write(df, f"data/{load_id}@{uuid.uuid4().hex}")
        if self.version() != base_manifest.version:
            raise RuntimeError(
                f"Another writer changed {self._path} during load {load_id}"
            )
        manifest = _Manifest(base_manifest.version + 1, df.schema.jsonValue(), files)
        path = storage.join_path(
            self._manifests, f"{manifest.version:010d}@{load_id}.json"
        )
        storage.publish_text(self._spark, path, json.dumps(asdict(manifest)))
        logger.info(
            "Committed %s as version %d of %s", load_id, manifest.version, self._path
        )

    def _write(self, df: DataFrame, relative_dir: str) -> dict[str, tuple[int, int]]:
        path = storage.join_path(self._path, relative_dir)
        partition_cols = (
            {} if self._partition_by is None else {_PARTITION: self._partition_by}
        )
        df = df.withColumns(partition_cols)
        options = {"maxRecordsPerFile": MAX_FILE_ROWS}
        if self._keys:
            df = df.sortWithinPartitions(*partition_cols, self._keys[0])
            options["parquet.page.row.count.limit"] = _PAGE_ROWS
        with concurrent_file_writers(df.sparkSession):
            df.write.options(**options).partitionBy(*partition_cols).parquet(path)
        pattern = f"{_PARTITION}=*/*.parquet" if partition_cols else "*.parquet"
        return {
            storage.join_path(relative_dir, name): (
                int(re.split("[=/]", name)[1]) if partition_cols else 0,
                size,
            )
            for name, size in storage.list_sizes(self._spark, path, pattern).items()
        }

    def _current(self) -> _Manifest:
        name = storage.find_last_name(self._spark, self._manifests, "*.json")
        return self._read_manifest(name) if name else _Manifest(0, {}, {})

    def _read_manifest(self, name: str) -> _Manifest:
        text = storage.read_text(self._spark, storage.join_path(self._manifests, name))
        return _Manifest(**json.loads(text))
