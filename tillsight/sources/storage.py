"""File and Parquet table utilities for the cluster's shared file system."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.functions.columns import quoted
from tillsight.sources.open_files import concurrent_file_writers

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Approximate number of files to sample when estimating the size of a table with many files.
_SIZE_SAMPLE_FILES = 50
# Only Parquet v2 pages use dictionary encoding for decimals with precision above 18.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def join_glob(folder: str, pattern: str) -> str:
    """Join a glob pattern onto a directory, escaping glob characters in the directory path."""
    return join_path(re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder)), pattern)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Overwrite a Parquet table and read it back. Use ``compact`` for high-precision decimals."""
    writer = rows.write.options(**(_PARQUET_WRITE_OPTIONS if compact else {}))
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    with concurrent_file_writers(rows.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path)
    logger.info("Wrote %s", path)
    return read_parquet_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the Parquet table partitions that are present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with concurrent_file_writers(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet table, restoring partition columns to their schema position."""
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return join_path(_checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing a table to shared storage, where it survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def staged(rows: DataFrame, purpose: str, compact: bool = False) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the staging table when the block exits."""
    staging_dir = new_scratch_path(rows.sparkSession, purpose)
    try:
        yield write_table(rows, staging_dir, (), compact)
    finally:
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def list_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Like :func:`list_names`, but map each path to its file size in bytes."""
    depth = pattern.count("/") + 1
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
        for status in _glob_status(spark, folder, pattern)
    }


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's input files; 0 if there are none."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: max(len(files) // _SIZE_SAMPLE_FILES, 1)]
    fs_and_paths = (
        _get_fs_and_path(rows.sparkSession, unquote(file)) for file in sampled_files
    )
    sampled_bytes = sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in fs_and_paths
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def modified_micros(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in microseconds since the Unix epoch."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return 1000 * fs.getFileStatus(hadoop_path).getModificationTime()


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name in :func:`list_names` order without fetching each match from the JVM."""
    matches = _glob_status(spark, folder, pattern)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file, so readers never see a partial write."""
    publish_bytes(spark, path, text.encode())


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Like :func:`publish_text`, but for binary content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` via the JVM, as PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, join_glob(folder, pattern))
    return fs.globStatus(hadoop_path) or []


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()
