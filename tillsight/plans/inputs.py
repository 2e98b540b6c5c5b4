"""Readers for the input tables, at each level of enrichment that the queries need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.enrich import classify, enrich, with_totals
from tillsight.operators.skew import repartition_for_parallelism
from tillsight.operators.uploads import as_daily_rows, get_latest_files_with_text
from tillsight.sources.csv_folder import list_csv_folder, read_csv_folder
from tillsight.sources.intake import list_files
from tillsight.sources.json_folder import read_json_folder
from tillsight.sources.storage import join_path
from tillsight.sources.tables import has_table, read_table


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``daily_sales`` table, falling back to the rows of each outlet's latest upload."""
    if has_table(spark, data_dir, "daily_sales"):
        return read_table(spark, data_dir, "daily_sales")
    return as_daily_rows(
        get_latest_files_with_text(read_uploaded_files(spark, data_dir))
    )


def list_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that :func:`read_raw_rows` reads."""
    for table in ("daily_sales", "sales_files"):
        if has_table(spark, data_dir, table):
            return list_files(spark, join_path(data_dir, f"{table}.parquet"))
    return list_csv_folder(spark, data_dir)


def read_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows and add sales totals."""
    return with_totals(read_raw_rows(spark, data_dir))


def read_classified_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows and add sales totals, dominant therapy, day type and quarter."""
    return classify(read_raw_rows(spark, data_dir))


def read_flagged_days(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Read and fully enrich the raw rows, flagging them against their group or global mean."""
    return enrich(read_raw_rows(spark, data_dir), group_cols)


def read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``sales_files`` table, falling back to the CSV files at or under ``data_dir``."""
    if has_table(spark, data_dir, "sales_files"):
        return repartition_for_parallelism(
            read_table(spark, data_dir, "sales_files"), "file_id"
        )
    return read_csv_folder(spark, data_dir)


def read_upload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``upload_events`` table, falling back to the JSON files under ``data_dir``."""
    if has_table(spark, data_dir, "upload_events"):
        return read_table(spark, data_dir, "upload_events")
    return read_json_folder(spark, data_dir)
