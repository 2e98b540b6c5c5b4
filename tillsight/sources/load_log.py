"""Persist rows from a stream's earlier batches so that new batches can be compared against them.

A log is partitioned by calendar period and sorted by a key, so a batch reads only the Parquet pages
for its own periods and keys. Small files are compacted as they accumulate across batches.

Each log belongs to a versioned table, and the load number is that table's version before the load.
A load is written to the log first and committed to the table last. If interrupted in between, it is
replayed with the same rows and load number, and the existing log entry is reused.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import quarter_key
from tillsight.sources.versioned import VersionedTable

LOAD_COLUMN = "load"


class LoadLog:
    """The log at ``path``, as of the given load number."""

    def __init__(
        self, spark: SparkSession, path: str, load_number: int, period: Column, key: str
    ):
        self._table = VersionedTable(spark, path, period, [key])
        self._number = load_number

    def add(self, df: DataFrame) -> DataFrame:
        """Append this load's rows to the log and read them back."""
        load_id = f"load-{self._number}"
        self._table.revise(load_id, df.withColumn(LOAD_COLUMN, F.lit(self._number)))
        return (
            self._table.written_by(load_id)
            .filter(F.col(LOAD_COLUMN) == self._number)
            .drop(LOAD_COLUMN)
        )

    def earlier(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows from earlier loads that match ``lookup_df`` on period and ``keys``."""
        matches = self._table.look_up(lookup_df, keys)
        return matches.filter(F.col(LOAD_COLUMN) < self._number).drop(
            LOAD_COLUMN, "file"
        )

    def history(self, periods: Collection[int]) -> DataFrame:
        """Return rows in the given periods from this load and all earlier ones."""
        return (
            self._table.read(periods)
            .filter(F.col(LOAD_COLUMN) <= self._number)
            .drop(LOAD_COLUMN)
        )


def deduplicate_lines(df: DataFrame, path: str, load_number: int) -> DataFrame:
    """Log a load's line IDs and deduplicate its lines, within the load and against earlier loads.

    Duplicates can arrive arbitrarily late, so IDs never expire. All duplicates of a line have the
    same ``loaded_at``, so only IDs from the same ``loaded_at`` quarters need to be compared.
    """
    log = LoadLog(df.sparkSession, path, load_number, F.col("period"), "line_id")
    line_ids = log.add(df.select("line_id", quarter_key("loaded_at").alias("period")))
    # Duplicates are identical. Unlike distinct(), grouping by ID partitions rows on the join key.
    agg_exprs = (F.max(column).alias(column) for column in df.drop("line_id").columns)
    unique_lines = df.groupBy("line_id").agg(*agg_exprs)
    if not load_number:
        return unique_lines
    return unique_lines.join(
        log.earlier(line_ids, ["line_id"]).select("line_id").distinct(),
        "line_id",
        "anti",
    )
