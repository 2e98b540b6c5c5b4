"""Read a directory of CSV files into the ``sales_files`` table schema.

Each outlet uploads to its own directory, whose name ends in the outlet ID, such as
``raw/Main Street Pharmacy 17/``. For files directly under the root, the ID comes from the file
name, as in ``raw/17.csv``. A name with no numeric suffix is hashed to produce an ID. The file
modification time is used as the upload time.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import to_utc_ntz
from tillsight.sources.intake import list_files
from tillsight.sources.storage import full_uri, modified_micros
from tillsight.sources.tables import file_stream

_FILE_SCHEMA = "value STRING"
_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}


def list_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of all CSV files, even empty ones."""
    scanned_files = list_files(spark, folder, **_READ_OPTIONS)
    all_paths = _list_paths(spark, folder)
    # Spark lists zero-byte files but excludes them from every scan.
    empty_paths = [
        path for (path,) in all_paths.join(scanned_files, "path", "anti").collect()
    ]
    modified_times = pa.array(
        [modified_micros(spark, path) for path in empty_paths], pa.int64()
    )
    empty_files = pa.table(
        {"path": pa.array(empty_paths, pa.string()), "modified": modified_times}
    )
    return scanned_files.unionByName(
        spark.createDataFrame(empty_files).withColumn("length", F.lit(0))
    )


def read_csv_folder(
    spark: SparkSession, folder: str, may_be_empty: bool = False
) -> DataFrame:
    """Read CSV files recursively, one row per file.

    Raises ``FileNotFoundError`` if there are none, unless ``may_be_empty`` is set.
    """
    validate_unique_outlet_ids(spark, folder)
    if not may_be_empty and _list_paths(spark, folder).isEmpty():
        raise FileNotFoundError(
            f"{folder} holds neither the input tables nor any CSV file"
        )
    files = _with_file_metadata(
        spark.read.schema(_FILE_SCHEMA).text(folder, wholetext=True, **_READ_OPTIONS)
    )
    return _to_uploads(files, full_uri(spark, folder)).union(
        read_empty_files(spark, folder)
    )


def read_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per zero-byte CSV file, which batch scans and streams both skip."""
    files = (
        list_csv_folder(spark, folder)
        .filter("length = 0")
        .withColumn("value", F.lit(""))
    )
    return _to_uploads(files, full_uri(spark, folder))


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream non-empty CSV files that arrive at new paths under the directory."""
    files = file_stream(spark, _FILE_SCHEMA).text(
        folder, wholetext=True, **_READ_OPTIONS
    )
    return _to_uploads(_with_file_metadata(files), full_uri(spark, folder))


def validate_unique_outlet_ids(spark: SparkSession, folder: str) -> None:
    """Raise if two directories share an outlet ID, as one would overwrite the other's history."""
    outlet_path = _outlet_path(full_uri(spark, folder))
    paths_by_outlet = _list_paths(spark, folder).groupBy(
        _outlet_id(outlet_path).alias("outlet_id")
    )
    min_max_paths = paths_by_outlet.agg(
        F.min(outlet_path).alias("one"), F.max(outlet_path).alias("other")
    )
    if collision := min_max_paths.filter("one != other").first():
        raise ValueError(
            f"{collision.one} and {collision.other} would both be outlet {collision.outlet_id}; rename one"
        )


def _with_file_metadata(files: DataFrame) -> DataFrame:
    # File paths are URIs, where "+" is literal. Escape it so url_decode doesn't make it a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    modified = F.unix_micros("_metadata.file_modification_time")
    return files.select(path.alias("path"), modified.alias("modified"), "value")


def _to_uploads(files: DataFrame, root_uri: str) -> DataFrame:
    return files.select(
        F.xxhash64("path", "modified").alias("file_id"),
        _outlet_id(_outlet_path(root_uri)).alias("outlet_id"),
        F.col("path").alias("object_key"),
        to_utc_ntz(F.timestamp_micros("modified")).alias("uploaded_at"),
        F.col("value").alias("csv_text"),
    )


def _outlet_path(root_uri: str) -> Column:
    """Return the path that identifies a file's outlet.

    This is the parent directory or, for a root-level file, its own path without the extension.
    """
    parent_dir = F.regexp_replace("path", "/[^/]*$", "")
    is_in_root = parent_dir == root_uri.rstrip("/")
    return F.when(is_in_root, F.regexp_replace("path", r"(?i)\.csv$", "")).otherwise(
        parent_dir
    )


def _outlet_id(outlet_path: Column) -> Column:
    name = F.substring_index(outlet_path, "/", -1)
    return F.coalesce(
        F.regexp_substr(name, F.lit("[0-9]+$")).try_cast("long"), F.xxhash64(name)
    )


def _list_paths(spark: SparkSession, folder: str) -> DataFrame:
    uris = list_files(spark, folder, **_READ_OPTIONS).inputFiles()
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in uris]
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
