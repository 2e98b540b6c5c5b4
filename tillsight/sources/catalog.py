"""Register Parquet output directories as SQL tables and views."""

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillsight.functions.columns import quoted
from tillsight.sources.published import current_rows_sql
from tillsight.sources.storage import join_path, exists, full_uri, list_names

logger = logging.getLogger(__name__)


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, database-qualified table name for use in SQL."""
    return f"{quoted(database)}.{quoted(table)}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database located at ``folder`` if it doesn't already exist."""
    location = _location_literal(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register a directory as an external table, replacing any existing one with that name.

    Only the catalog entry is replaced. Dropping a managed table would delete its files, so this
    raises ``ValueError`` if the name belongs to anything other than an external table.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    location = _location_literal(spark, folder)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def register_published(spark: SparkSession, database: str, folder: str) -> None:
    """Create or replace views over the current rows of an upload stream's four tables."""
    create_database(spark, database, join_path(folder, "database"))
    for table, query in current_rows_sql(spark, folder).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(database, table)} AS {query}"
        )


def discover_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create a temp view for each fully written Parquet table in a directory and return the names.

    Schemas and partitions are inferred from the files, so no metastore is needed. Upload stream
    tables are also included, filtered to their current rows.
    """
    view_names = []
    for name, query in current_rows_sql(spark, folder).items():
        spark.sql(query).createOrReplaceTempView(name)
        view_names.append(name)
    for name in list_names(spark, folder, "*"):
        if not name.isidentifier() or not exists(
            spark, join_path(folder, name, "_SUCCESS")
        ):
            continue
        try:
            df = spark.read.parquet(join_path(folder, name))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            logger.warning(
                "Table %s in %s has no files to take its columns from", name, folder
            )
        else:
            df.createOrReplaceTempView(quoted(name))
            view_names.append(name)
    return view_names


def _location_literal(spark: SparkSession, folder: str) -> str:
    """Return the directory's absolute URI as a SQL string literal.

    The catalog would resolve a relative path against the warehouse directory.
    """
    return "'" + full_uri(spark, folder).replace("\\", "\\\\").replace("'", "\\'") + "'"
