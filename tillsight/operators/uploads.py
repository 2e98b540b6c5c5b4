"""Parse uploaded CSV files by header name and compare consecutive uploads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import FILE_KEY, LONG_TOTAL, OUTLET_KEY, PRODUCT_CODES
from tillsight.functions import csv_text, long_decimals
from tillsight.operators import quality
from tillsight.operators.enrich import (
    BASELINE_COLUMNS,
    classify,
    flag_performance,
    with_totals,
)
from tillsight.operators.skew import estimate_sort_partitions
from tillsight.operators.versions import last_per_key
from tillsight.sources.storage import materialise

# Maps daily table column names to the lowercase CSV headers of a sales file.
HEADERS = {
    "datum": "datum",
    **{code: code for code in PRODUCT_CODES},
    "sale_year": "year",
    "sale_month": "month",
    "weekday_name": "weekday name",
}
# Sort order for an outlet's files, from oldest to latest.
UPLOAD_ORDER = ("uploaded_at", "file_id")
# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("integer", "double", "string")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest upload for each outlet."""
    return last_per_key(files, OUTLET_KEY, UPLOAD_ORDER)


def get_latest_files_with_text(files: DataFrame) -> DataFrame:
    """Like :func:`get_latest_files`, but sort only the keys to avoid sorting the CSV text."""
    return files.join(get_latest_files(files).select("file_id"), "file_id", "semi")


def as_daily_rows(files: DataFrame) -> DataFrame:
    """Parse files into the schema of loaded daily rows. Files have no chain, so it is null.

    Line ids are a hash of the file id plus the record number, so the last record of a duplicate
    date is the current one. Extra columns are serialised to JSON because map columns don't support
    equality comparison.
    """
    line_id = F.shiftright(F.xxhash64("file_id"), 1) + F.col("record_no")
    return parse_files(files, (*FILE_KEY, "uploaded_at")).select(
        line_id.alias("line_id"),
        *OUTLET_KEY,
        F.lit(None).cast("long").alias("chain_id"),
        *HEADERS,
        F.col("uploaded_at").alias("loaded_at"),
        F.to_json("extra_columns").alias("extra_columns"),
        LONG_TOTAL,
    )


def parse_files(
    files: DataFrame, keep: Sequence[str] = FILE_KEY, exact: bool = True
) -> DataFrame:
    """Parse each CSV record into a typed raw daily row, retaining the file's ``keep`` columns.

    Missing, empty or unparseable values become null, so malformed records never fail the read.
    Unknown columns go into the ``extra_columns`` map. Amounts are decimals if ``exact`` is set and
    doubles otherwise. If an amount doesn't fit the decimal type, the record's total is also stored
    as a string.
    """
    fields = {code: F.col(code) for code in PRODUCT_CODES}
    if exact:
        amounts = {
            code: long_decimals.parse_amount(text) for code, text in fields.items()
        }
        amounts[LONG_TOTAL] = long_decimals.sum_if_long(list(fields.values()))
    else:
        amounts = {
            code: csv_text.parse_decimal(text, "double")
            for code, text in fields.items()
        }
    date_parts = {
        part: csv_text.parse_integer(part) for part in ("sale_year", "sale_month")
    }
    return _extract_record_fields(files, keep).withColumns(amounts | date_parts)


def check_uploads(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's metadata (without the CSV text), quality check results and outcome."""
    return quality.check_files(with_totals(records), files.drop("csv_text"))


def enrich_uploads(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Enrich the records of the files that appear in the quality-checked ``runs``."""
    matched = records.join(runs.select("file_id", *BASELINE_COLUMNS), "file_id")
    return flag_performance(
        classify(matched.select(*records.columns, *BASELINE_COLUMNS))
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    with_header = _split_lines_and_header(files, ["file_id"])
    field = F.col("field")
    type_index = F.when(
        csv_text.is_plain_decimal(field), field.contains(".").cast("int")
    )
    widest_index = len(INFERRED_TYPES) - 1
    column_stats = (
        _explode_records(with_header)
        .select("file_id", F.posexplode_outer("fields").alias("index", "field"))
        .withColumn("field", F.trim(field))
        .filter(field != "")
        .groupBy("file_id", "index")
        .agg(
            F.max(type_index.otherwise(widest_index)).alias("type"),
            F.count("*").alias("filled"),
        )
    )
    return (
        with_header.select(
            "file_id", F.posexplode("header").alias("index", "column_name")
        )
        .join(column_stats, ["file_id", "index"], "left")
        .fillna({"type": widest_index, "filled": 0})
        .select(
            "file_id",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.get(F.lit(list(INFERRED_TYPES)), "type").alias("inferred_type"),
            "filled",
            F.col("column_name").isin(*HEADERS.values()).alias("expected"),
        )
    )


def with_previous_upload(files: DataFrame) -> DataFrame:
    """Return each upload with its ``prev_file_id``, excluding each outlet's first upload.

    Files can be heavily skewed towards one outlet, so they are range-partitioned and only the
    outlet's last file in each partition enters the outlet-wide window. Range boundaries come from
    sampling, so the partitioned data is materialised before it is read twice.
    """
    sort_cols = (*OUTLET_KEY, *UPLOAD_ORDER)
    range_partitioned = files.select(*sort_cols).repartitionByRange(*sort_cols)
    sliced = materialise(
        range_partitioned.withColumn("slice", F.spark_partition_id()), "upload-order"
    )
    slice_keys = [*OUTLET_KEY, "slice"]
    lag_across_slices = F.lag("file_id").over(
        Window.partitionBy(*OUTLET_KEY).orderBy("slice")
    )
    lag_within_slice = F.lag("file_id").over(
        Window.partitionBy(*slice_keys).orderBy(*UPLOAD_ORDER)
    )
    slice_boundaries = last_per_key(sliced, slice_keys, UPLOAD_ORDER).select(
        *slice_keys, lag_across_slices.alias("before_slice")
    )
    return (
        sliced.join(slice_boundaries, slice_keys)
        .select(
            "file_id",
            *OUTLET_KEY,
            F.coalesce(lag_within_slice, "before_slice").alias("prev_file_id"),
        )
        .filter("prev_file_id IS NOT NULL")
    )


def restatement_diff(files: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged days in each upload versus the previous one.

    For duplicate dates within a file, the last record is used. Each file is parsed once and its
    records are reused for the comparisons with the previous and next upload. Most days are resent
    verbatim, so amounts are compared numerically only when their strings differ. Records are sorted
    only after the shuffle, in partitions that fit in memory.
    """
    pairs = with_previous_upload(files)
    next_uploads = pairs.selectExpr(
        "prev_file_id AS file_id", "file_id AS next_file_id"
    )
    sort_partitions = estimate_sort_partitions(files)
    # A single shuffle of the CSV text parallelises parsing and partitions it by the join key.
    join_partitions = max(
        sort_partitions,
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    files_with_next = files.repartition(join_partitions, "file_id").join(
        next_uploads, "file_id", "left"
    )
    records = _extract_record_fields(files_with_next, next_uploads.columns)
    # Comparisons are keyed by the newer file's id. Newline is a safe delimiter: no field has one.
    comparison_ids = F.when(F.isnotnull("datum"), F.array("file_id", "next_file_id"))
    is_new = F.col("is_new")
    days = (
        records.withColumn("amounts", F.array_join(F.array(*PRODUCT_CODES), "\n", ""))
        .withColumn("comparison", F.explode(comparison_ids))
        .filter("comparison IS NOT NULL")
        .withColumn("is_new", F.col("file_id") == F.col("comparison"))
        .repartition(sort_partitions, "comparison")
        .groupBy("comparison", "datum")
        .agg(
            F.max_by("amounts", F.when(is_new, F.col("record_no"))).alias("new"),
            F.max_by("amounts", F.when(~is_new, F.col("record_no"))).alias("old"),
        )
    )
    new, old = F.col("new"), F.col("old")
    change_types = {
        "added_days": old.isNull(),
        "removed_days": new.isNull(),
        "changed_days": ~F.col("same"),
        "same_days": F.col("same"),
    }
    counts = (
        days.withColumn(
            "same", (new == old) | (_normalise_amounts(new) == _normalise_amounts(old))
        )
        .groupBy(F.col("comparison").alias("file_id"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_types.items()
            )
        )
    )
    return pairs.join(counts, "file_id", "left").fillna(0, list(change_types))


def _normalise_amounts(amounts: Column) -> Column:
    amount_strings = F.split(amounts, "\n")
    return F.transform(amount_strings, csv_text.shortest_form)


def _extract_record_fields(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract trimmed fields into named columns, resolving header positions once per file."""

    def get_header_indexes(names: Column) -> Column:
        return F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        )

    known_headers = F.lit(list(HEADERS.values()))
    extra_headers = F.array_except("header", known_headers)
    with_header = _split_lines_and_header(files, keep).withColumns(
        {
            "known_indexes": get_header_indexes(known_headers),
            "other_indexes": F.map_from_arrays(
                extra_headers, get_header_indexes(extra_headers)
            ),
            "header_size": F.size("header"),
        }
    )
    known_columns = (
        csv_text.field_at("fields", F.get("known_indexes", index)).alias(column)
        for index, column in enumerate(HEADERS)
    )
    extra_columns = F.transform_values(
        "other_indexes", lambda _, index: csv_text.field_at("fields", index)
    )
    return _explode_records(with_header).select(
        *keep,
        "record_no",
        *known_columns,
        (F.size("fields") == F.col("header_size")).alias("well_formed"),
        extra_columns.alias("extra_columns"),
    )


def _split_lines_and_header(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    with_lines = files.select(
        *keep, csv_text.non_empty_lines("csv_text").alias("lines")
    )
    return with_lines.withColumn("header", csv_text.parse_header(F.get("lines", 0)))


def _explode_records(files: DataFrame) -> DataFrame:
    # A non-outer explode would make Spark split each file twice more to filter out empty arrays.
    lines = files.select("*", F.posexplode_outer("lines").alias("record_no", "line"))
    return lines.filter("record_no > 0").withColumn(
        "fields", csv_text.split_fields("line")
    )
