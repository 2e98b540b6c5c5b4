"""Flagging of rows to quarantine, so that the remaining rows pass the critical checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import OUTLET_KEY, TOTAL
from tillsight.functions.columns import first_matching_label
from tillsight.operators.enrich import with_totals
from tillsight.operators.skew import find_hot_keys, split_by_hot_keys
from tillsight.operators.versions import mark_latest


def with_quarantine_reason(raw_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the critical check each row fails, or null for valid rows.

    Among otherwise valid rows with the same outlet and date string, all but one copy of the latest
    are flagged as duplicates.
    """
    row_failure = first_matching_label(
        {"null_dates": F.isnull("datum"), "negative_sales": F.col(TOTAL) < 0}
    )
    checked_df = with_totals(raw_df).select(
        *raw_df.columns, row_failure.alias("reason")
    )
    dedup_keys = (*OUTLET_KEY, "datum", "reason")
    marked_df = mark_latest(
        split_by_hot_keys(checked_df, find_hot_keys(raw_df, OUTLET_KEY)), dedup_keys
    )
    reason = F.coalesce("reason", F.when(~F.col("is_latest"), "duplicate_dates"))
    return marked_df.select(*raw_df.columns, reason.alias("reason"))
