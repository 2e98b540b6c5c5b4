"""Streaming jobs over storage notifications: arrival deduplication and upload burst detection.

Reads the ``upload_events`` table in ``data_dir`` if present, or else watches for new JSON files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import month_index, quarter_key
from tillsight.operators import notifications
from tillsight.sources.json_folder import stream_json_folder
from tillsight.sources.load_log import LoadLog
from tillsight.sources.storage import join_path, staged
from tillsight.sources.tables import has_table, stream_table
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.runner import run_stream

_BURST_KEYS = ("folder", "first_upload")
_FOLDER_DAY_KEYS = ["folder", "day"]
# Partition for the few bursts whose session window crosses a quarter boundary.
_CROSS_QUARTER_PARTITION = -1


def stream_arrival_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``arrivals``, deduplicating notifications to one row per uploaded raw file.

    Reads every record in a message, whereas the upload trigger reads only the first.
    """
    deliveries = notifications.extract_deliveries(stream_messages(spark, data_dir))
    return run_stream("arrivals", deliveries, _update_arrivals, output_dir, interval)


def stream_upload_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``bursts``, sessionizing each folder's uploads with a ten-minute gap.

    A burst needs only one job run. A late message may extend a burst or merge two.
    """
    uploads = notifications.folder_uploads(stream_messages(spark, data_dir))
    return run_stream("bursts", uploads, _update_bursts, output_dir, interval)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream notifications from the ``upload_events`` table, falling back to JSON files."""
    if has_table(spark, data_dir, "upload_events"):
        return stream_table(spark, data_dir, "upload_events")
    return stream_json_folder(spark, data_dir)


def _update_arrivals(deliveries: DataFrame, load_id: str, output_dir: str) -> None:
    """Upsert the batch into ``arrivals``, merging only with stored rows for the same uploads."""
    month = month_index(F.year("event_time"), F.month("event_time"))
    path = join_path(output_dir, "arrivals")
    keys = ["file_key", "bucket", "event_time"]
    arrivals = VersionedTable(deliveries.sparkSession, path, month, keys)

    def merge_deliveries(df: DataFrame) -> DataFrame:
        # Repartition so that each task doesn't write a small file for every month.
        return notifications.combine_deliveries(df).repartitionByRange(month, *keys)

    arrivals.merge(load_id, deliveries, merge_deliveries)


def _update_bursts(uploads: DataFrame, load_id: str, output_dir: str) -> None:
    """Sessionize new uploads together with the uploads of any burst whose window they fall in."""
    spark, (window_start, window_end) = uploads.sparkSession, _burst_window_bounds()
    in_one_quarter = quarter_key(window_start) == quarter_key(window_end)
    quarter = F.when(in_one_quarter, quarter_key(window_start)).otherwise(
        _CROSS_QUARTER_PARTITION
    )
    table = VersionedTable(spark, join_path(output_dir, "bursts"), quarter, _BURST_KEYS)
    load_log = LoadLog(
        spark,
        join_path(output_dir, "uploads"),
        table.version(),
        quarter_key("day"),
        "folder",
    )
    batch = uploads.distinct().withColumn("day", F.to_date("event_time"))
    if not table.version():
        table.revise(load_id, notifications.upload_bursts(load_log.add(batch)))
        return

    new_uploads = load_log.add(
        batch.join(load_log.earlier(batch, batch.columns), batch.columns, "anti")
    )
    quarters = [
        period
        for (period,) in new_uploads.select(quarter_key("day")).distinct().collect()
    ]
    candidates = _explode_bursts_by_day(
        table.look_up(new_uploads, ["folder"], [_CROSS_QUARTER_PARTITION, *quarters])
    )
    matched = candidates.join(new_uploads, _FOLDER_DAY_KEYS).filter(
        F.col("event_time").between(window_start, window_end)
    )
    with staged(
        matched.select(*_BURST_KEYS, "last_upload", "file").distinct(), "bursts"
    ) as stale_bursts:
        burst_days = _explode_bursts_by_day(stale_bursts)
        prior_uploads = load_log.earlier(burst_days, _FOLDER_DAY_KEYS).join(
            burst_days, _FOLDER_DAY_KEYS
        )
        prior_uploads = prior_uploads.filter(
            "event_time BETWEEN first_upload AND last_upload"
        )
        bursts = notifications.upload_bursts(
            new_uploads.union(prior_uploads.select(new_uploads.columns))
        )
        table.revise(load_id, bursts, stale_bursts)


def _burst_window_bounds() -> tuple[Column, Column]:
    """Return the earliest and latest event times at which an upload would belong to a burst."""
    gap = F.make_dt_interval(mins=F.lit(notifications.BURST_GAP_MINUTES))
    return F.col("first_upload") - gap, F.col("last_upload") + gap


def _explode_bursts_by_day(bursts: DataFrame) -> DataFrame:
    """Explode each burst into one row per ``day`` in its window, for joining to uploads by day."""
    return bursts.withColumn(
        "day", F.explode(F.sequence(*map(F.to_date, _burst_window_bounds())))
    )
