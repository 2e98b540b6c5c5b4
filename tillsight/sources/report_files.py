"""Export business reports to CSV and load them for the dashboard."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources import storage

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportFormat:
    """A report's schema and sort columns. A leading minus sorts a column in descending order."""

    schema: str
    order: tuple[str, ...]


_MONEY = "DECIMAL(28,2)"
_PERCENT = "DECIMAL(28,1)"
REPORT_FORMATS = {
    "yoy_growth": ReportFormat(
        f"year INT, annual_sales {_MONEY}, prev_year {_MONEY}, yoy_growth_pct {_PERCENT}",
        ("year",),
    ),
    "revenue": ReportFormat(
        f"year INT, therapy STRING, total_revenue {_MONEY}",
        ("year", "-total_revenue", "therapy"),
    ),
    "mom": ReportFormat(
        f"year INT, month INT, monthly_sales {_MONEY}, prev_month {_MONEY}, "
        f"mom_growth_pct {_PERCENT}, trend STRING",
        ("year", "month"),
    ),
    "weekend": ReportFormat(
        f"year INT, day_type STRING, avg_daily_sales {_MONEY}, peak_sales {_MONEY}, "
        f"lowest_sales {_MONEY}, total_days BIGINT",
        ("year", "-avg_daily_sales", "day_type"),
    ),
    "quarterly_rank": ReportFormat(
        f"year INT, quarter STRING, quarterly_sales {_MONEY}, rank INT",
        ("year", "rank", "quarter"),
    ),
    "underperformance": ReportFormat(
        "year INT, quarter STRING, total_days BIGINT, bad_days BIGINT, "
        f"pct_underperforming {_PERCENT}",
        ("-pct_underperforming", "year", "quarter"),
    ),
    "quality": ReportFormat(
        "check_name STRING, result STRING, status STRING",
        ("check_name",),
    ),
    "annual_sales": ReportFormat(
        "year INT, outlets BIGINT, days BIGINT, annual_sales DOUBLE",
        ("year",),
    ),
}


def export_report(report: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``folder/name`` with one sorted CSV file: values quoted, nulls empty and unquoted.

    Reports have only a few rows per year regardless of input size, so a single task writes the
    file. Spark's ``quoteAll`` would also quote nulls, so each line is formatted here and passed to
    the writer as a single column that is written verbatim.
    """
    sort_exprs = (F.expr(key).asc_nulls_last() for key in REPORT_FORMATS[name].order)
    header = ",".join(f'"{column}"' for column in report.columns)
    line = F.concat_ws(",", *map(_quote_csv_value, report.columns))
    lines = (
        report.repartition(1)
        .sortWithinPartitions(*sort_exprs)
        .select(line.alias(header))
    )
    lines.write.csv(
        storage.join_path(folder, name),
        mode="overwrite",
        header=True,
        sep="\x1f",
        quote="",
        escape="",
    )


def load_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load an exported report by header name, ignoring order, case and surrounding whitespace.

    Falls back to ``<name>.csv`` if the export is missing. If there is no file, e.g. after an
    interrupted export, logs a warning and returns an empty DataFrame so that the rest of the
    dashboard still loads.
    """
    files = _list_non_empty_files(spark, folder, f"{name}/[!_.]*")
    files = files or _list_non_empty_files(spark, folder, f"{name}.csv")
    schema = StructType.fromDDL(REPORT_FORMATS[name].schema)
    if not files:
        logger.warning(
            "Report %s is missing in %s; export the reports first", name, folder
        )
        return storage.empty_table(spark, schema)
    raw_df = spark.read.csv(files, header=True, escape='"')
    normalized_df = raw_df.toDF(*(column.strip().lower() for column in raw_df.columns))
    present_fields = (field for field in schema if field.name in normalized_df.columns)
    return normalized_df.withColumns(
        {f.name: F.col(f.name).try_cast(f.dataType) for f in present_fields}
    )


def _list_non_empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    sizes = storage.list_sizes(spark, folder, pattern)
    return [storage.join_path(folder, name) for name, size in sizes.items() if size]


def _quote_csv_value(column: str) -> Column:
    quote = F.lit('"')
    escaped = F.replace(F.col(column).cast("string"), quote, F.lit('""'))
    return F.coalesce(F.concat(quote, escaped, quote), F.lit(""))
