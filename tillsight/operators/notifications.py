"""Process storage event notifications to track file arrivals and request job runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import epoch_micros
from tillsight.functions.object_keys import decode_key
from tillsight.operators.lookups import as_of_join, push_down_filter
from tillsight.operators.skew import salted_join

RAW_FOLDER = "raw/"
START_RUN = "start_run"
# Response status code for a request to start a run.
STATUS_OK = 200
# Maximum gap between consecutive uploads in the same burst.
BURST_GAP_MINUTES = 10

_UPLOAD_KEY = ("object_key", "uploaded_at")


def explode_records(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one flattened row per record."""
    return _flatten_records(messages_df.withColumn("record", F.explode("records")))


def trigger_decisions(messages_df: DataFrame) -> DataFrame:
    """Decide from each message's first record whether to start a run, ignore it or reject it."""
    action = (
        F.when(F.isnull("bucket") | F.isnull("file_key"), "invalid")
        .when(_is_raw_upload(), START_RUN)
        .otherwise("ignore")
    )
    return (
        _flatten_records(messages_df.withColumn("record", F.get("records", 0)))
        .withColumn("action", action)
        .select(
            "message_id",
            "bucket",
            "file_key",
            "action",
            F.when(F.col("action") == START_RUN, STATUS_OK).alias("status_code"),
            F.greatest(F.array_size("records") - 1, F.lit(0)).alias("unread_records"),
        )
    )


def run_requests(decisions_df: DataFrame) -> DataFrame:
    """Build run requests. Run IDs derive from message IDs, so they are stable across retries."""
    run_id = F.concat(F.lit("run-"), "message_id").alias("run_id")
    triggered_df = decisions_df.filter(F.col("action") == START_RUN)
    return triggered_df.select("message_id", run_id, "bucket", "file_key")


def requested_runs(messages_df: DataFrame) -> DataFrame:
    """Return messages whose first record is a raw file upload, with the file's ``object_key``."""
    first_records_df = _flatten_records(
        messages_df.withColumn("record", F.get("records", 0))
    )
    object_key = F.col("file_key").alias("object_key")
    return first_records_df.filter(_is_raw_upload()).select(
        "message_id", "received_at", object_key
    )


def with_file_at_receipt(requests_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the latest ``file_id`` for each request's object key as of ``received_at``."""
    keys_df = requests_df.select("object_key").distinct()
    versions_df = (
        push_down_filter(files_df, keys_df, "object_key")
        .join(keys_df, "object_key", "semi")
        .select(
            "object_key",
            F.col("uploaded_at").alias("received_at"),
            F.struct("uploaded_at", "file_id").alias("version"),
        )
    )
    joined_df = as_of_join(requests_df, versions_df, "object_key", "received_at")
    return joined_df.select(*requests_df.columns, "version.file_id")


def filter_notified_files(files_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return files with at least one upload notification."""
    notified_df = _object_created_events(messages_df).select(*_UPLOAD_KEY).distinct()
    return salted_join(files_df, notified_df, _UPLOAD_KEY, "semi")


def reconcile_files(files_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Report each stored file's notification count and the latency of its first notification."""
    notified_df = (
        _object_created_events(messages_df)
        .groupBy(*_UPLOAD_KEY)
        .agg(
            F.count_distinct("message_id").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    n_messages = F.zeroifnull("messages")
    status = (
        F.when(n_messages == 0, "missing")
        .when(n_messages == 1, "once")
        .otherwise("repeated")
    )
    return salted_join(files_df, notified_df, _UPLOAD_KEY, "left").select(
        "file_id",
        n_messages.alias("messages"),
        (epoch_micros("first_received_at") - epoch_micros("uploaded_at")).alias(
            "delay_micros"
        ),
        status.alias("status"),
    )


def extract_deliveries(messages_df: DataFrame) -> DataFrame:
    """Return one arrival row per raw file upload record, with a delivery count of 1."""
    return (
        explode_records(messages_df)
        .filter(_is_raw_upload() & F.isnotnull("bucket") & F.isnotnull("event_time"))
        .select(
            "bucket",
            "file_key",
            "event_time",
            F.lit(1).alias("deliveries"),
            F.col("received_at").alias("first_received_at"),
            "size_bytes",
        )
    )


def combine_deliveries(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate arrivals to one row per upload. The result can be re-aggregated with new rows."""
    return arrivals_df.groupBy("bucket", "file_key", "event_time").agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("size_bytes").alias("size_bytes"),
    )


def folder_uploads(messages_df: DataFrame) -> DataFrame:
    """Return upload records for outlet folders. Object keys are not decoded."""
    folder = F.regexp_extract("escaped_key", f"^{RAW_FOLDER}([^/]+)/", 1)
    return (
        explode_records(messages_df)
        .filter(_is_created() & F.isnotnull("event_time"))
        .select(folder.alias("folder"), "escaped_key", "event_time")
        .filter("folder != ''")
    )


def upload_bursts(uploads_df: DataFrame) -> DataFrame:
    """Sessionize each folder's uploads with a ten-minute gap, counting duplicate events once.

    Session windows would sort all of a folder's uploads in one task. Instead, uploads are bucketed
    into time slots as long as the gap. A slot cannot span bursts, so only its min and max
    timestamps are needed to find burst boundaries, regardless of its row count.
    """
    gap_micros = BURST_GAP_MINUTES * 60 * 1_000_000
    timestamped_df = uploads_df.withColumn("micros", epoch_micros("event_time"))
    bucketed_df = timestamped_df.withColumn(
        "slot", F.col("micros") - F.pmod("micros", gap_micros)
    )
    folder_window = Window.partitionBy("folder").orderBy("slot")
    slots_df = (
        bucketed_df.groupBy("folder", "slot")
        .agg(
            F.min("micros").alias("opens"),
            F.max("micros").alias("closes"),
            F.count("*").alias("records"),
        )
        .withColumn("pause", F.col("opens") - F.lag("closes").over(folder_window))
        .withColumn(
            "burst", F.count_if(F.col("pause") > gap_micros).over(folder_window)
        )
        .select("folder", "slot", "burst", "records")
    )
    file_stats_df = (
        salted_join(
            bucketed_df, slots_df, ("folder", "slot"), "left", row_count="records"
        )
        .groupBy("folder", "burst", "escaped_key")
        .agg(
            F.min("event_time").alias("first_upload"),
            F.max("event_time").alias("last_upload"),
            F.count_distinct("event_time").alias("uploads"),
        )
    )
    return (
        file_stats_df.groupBy("folder", "burst")
        .agg(
            F.min("first_upload").alias("first_upload"),
            F.max("last_upload").alias("last_upload"),
            F.sum("uploads").alias("uploads"),
            F.count("*").alias("files"),
        )
        .drop("burst")
    )


def _flatten_records(records_df: DataFrame) -> DataFrame:
    return records_df.withColumns(
        {
            "event_name": F.col("record.event_name"),
            "event_time": F.col("record.event_time"),
            "bucket": F.col("record.s3.bucket.name"),
            "escaped_key": F.col("record.s3.object.key"),
            "file_key": decode_key("record.s3.object.key"),
            "size_bytes": F.col("record.s3.object.size"),
        }
    ).drop("record")


def _object_created_events(messages_df: DataFrame) -> DataFrame:
    created_df = explode_records(messages_df).filter(_is_created())
    return created_df.withColumnsRenamed(
        {"file_key": "object_key", "event_time": "uploaded_at"}
    )


def _is_created() -> Column:
    return F.col("event_name").startswith("ObjectCreated:")


def _is_raw_upload() -> Column:
    return _is_created() & F.col("file_key").startswith(RAW_FOLDER)
