"""Processed tables of the upload streams, each exposing one current file per outlet.

Rewriting the tables on every upload would take time proportional to their size. Instead, each batch
appends the rows of its selected files as a numbered load, then commits ``outlet_runs``, which
points to each outlet's current files. That commit switches all of an outlet's tables atomically.
Read the tables with :func:`read_published` or through their views, and run
:func:`compact_published` periodically so that superseded rows are no longer scanned.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import quoted
from tillsight.sources.load_log import LOAD_COLUMN
from tillsight.sources.storage import join_path, full_uri, write_table
from tillsight.sources.versioned import VersionedTable

OUTLET_RUNS = "outlet_runs"
# Maps each table a stream maintains to the outlet_runs column that points to its current file.
PUBLISHED_TABLES = {
    "quality_reports": "newest",
    "daily_enriched": "published",
    "monthly_summary": "published",
    "mom_trends": "published",
}


def outlet_runs(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the ``outlet_runs`` table, which has one row per outlet.

    Its ``newest`` and ``published`` columns each reference a load and a file.
    """
    return VersionedTable(spark, join_path(output_dir, OUTLET_RUNS))


def add_load(output_dir: str, number: int, name: str, rows: DataFrame) -> DataFrame:
    """Write a table's partition for the given load and read it back."""
    return write_table(
        rows, join_path(_log_path(output_dir, name), f"{LOAD_COLUMN}={number}")
    )


def read_loads(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table's rows from all committed loads, including superseded rows."""
    committed_version = outlet_runs(spark, output_dir).version()
    return (
        spark.read.parquet(_log_path(output_dir, name))
        .filter(F.col(LOAD_COLUMN) < committed_version)
        .drop(LOAD_COLUMN)
    )


def current_rows_sql(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Build a query for the current rows of each table in ``PUBLISHED_TABLES``.

    Returns an empty dict if no stream has committed to ``output_dir``.
    """
    table = outlet_runs(spark, output_dir)
    if not table.version():
        return {}
    outlets = table.read()
    (min_load,) = outlets.select(
        F.min(F.least(f"newest.{LOAD_COLUMN}", f"published.{LOAD_COLUMN}"))
    ).first()
    # Every load rewrites outlet_runs in full, so all of its files are in one directory.
    snapshot_dir = unquote(outlets.inputFiles()[0].rpartition("/")[0])
    return {
        name: f"""
            SELECT * EXCEPT ({LOAD_COLUMN})
            FROM parquet.{quoted(full_uri(spark, _log_path(output_dir, name)))} AS logged
            SEMI JOIN parquet.{quoted(snapshot_dir)} AS outlets
                ON logged.{LOAD_COLUMN} = outlets.{pointer_col}.{LOAD_COLUMN} AND logged.file_id = outlets.{pointer_col}.file_id
            WHERE logged.{LOAD_COLUMN} BETWEEN {min_load or 0} AND {table.version() - 1}"""
        for name, pointer_col in PUBLISHED_TABLES.items()
    }


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the ``PUBLISHED_TABLES``, filtered to each outlet's current file."""
    return spark.sql(current_rows_sql(spark, output_dir)[name])


def compact_published(spark: SparkSession, output_dir: str) -> None:
    """Compact the current rows into a new load so that earlier loads are no longer read.

    Call this between stream runs. Views switch to the new load on the next run.
    """
    table = outlet_runs(spark, output_dir)
    load_number = table.version()
    for name, query in current_rows_sql(spark, output_dir).items():
        add_load(output_dir, load_number, name, spark.sql(query))
    updated_pointers = {
        pointer_col: F.col(pointer_col).withField(LOAD_COLUMN, F.lit(load_number))
        for pointer_col in PUBLISHED_TABLES.values()
    }
    table.replace(
        f"compaction-{load_number}", table.read().withColumns(updated_pointers)
    )


def _log_path(output_dir: str, name: str) -> str:
    return join_path(output_dir, "processed_uploads", name)
