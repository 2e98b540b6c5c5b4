"""Batch and streaming readers for the input tables, with explicit schemas.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a
directory of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillsight.sources.storage import join_path, exists, join_glob

SCHEMAS = {
    "daily_sales": """
        line_id BIGINT, outlet_id BIGINT, chain_id BIGINT, datum STRING,
        m01ab DECIMAL(12,3), m01ae DECIMAL(12,3), n02ba DECIMAL(12,3), n02be DECIMAL(12,3),
        n05b DECIMAL(12,3), n05c DECIMAL(12,3), r03 DECIMAL(12,3), r06 DECIMAL(12,3),
        sale_year INT, sale_month INT, weekday_name STRING, loaded_at TIMESTAMP_NTZ""",
    "sales_files": """
        file_id BIGINT, outlet_id BIGINT, object_key STRING, uploaded_at TIMESTAMP_NTZ,
        csv_text STRING""",
    "upload_events": """
        message_id BIGINT, received_at TIMESTAMP_NTZ,
        records ARRAY<STRUCT<
            event_name: STRING,
            event_time: TIMESTAMP_NTZ,
            s3: STRUCT<
                bucket: STRUCT<name: STRING>,
                object: STRUCT<key: STRING, size: BIGINT>>>>""",
    "dashboard_filters": "filter_id BIGINT, outlet_id BIGINT, selected_years ARRAY<INT>",
    "outlets": "outlet_id BIGINT, outlet_name STRING, chain_id BIGINT, region_name STRING",
    "chains": "chain_id BIGINT, chain_name STRING",
    "therapy_map": "product_code STRING, therapy STRING",
}

# Limit the input per core in each micro-batch so that a failure retries one batch rather than
# the whole backlog.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
# By default, a file stream ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``; always false if that is a CSV file path."""
    is_csv_file = str(data_dir).lower().endswith(".csv")
    return not is_csv_file and exists(spark, join_path(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_files(spark: SparkSession, files: Sequence[str], name: str) -> DataFrame:
    """Read only the given files of an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(*files)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    # A file stream treats a plain path as a directory; a glob also matches a single file.
    pattern = join_glob(data_dir, f"{{{name}.parquet}}")
    return file_stream(spark, SCHEMAS[name]).parquet(pattern)


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that includes old files and sizes batches for the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options)
