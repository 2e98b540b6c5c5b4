"""Read storage notifications from JSON files into the ``upload_events`` table schema.

Each file contains one message in the object store's event format::

    {"Records": [{"eventName": "ObjectCreated:Put", "eventTime": "2024-03-10T02:30:00.000Z",
                  "s3": {"bucket": {"name": "sales"},
                         "object": {"key": "raw/7/a.csv", "size": 9}}}]}

The file modification time is used as ``received_at``. A file that doesn't match this format
produces a message with no records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import to_utc_ntz
from tillsight.sources.tables import file_stream

_FILE_SCHEMA = "value STRING"
_READ_OPTIONS = {
    "wholetext": True,
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.json",
}
_MESSAGE_SCHEMA = """
    Records ARRAY<STRUCT<
        eventName: STRING,
        eventTime: TIMESTAMP,
        s3: STRUCT<bucket: STRUCT<name: STRING>, object: STRUCT<key: STRING, size: BIGINT>>>>"""


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON files recursively, one row per file.

    Raises ``FileNotFoundError`` if there are none.
    """
    files = spark.read.schema(_FILE_SCHEMA).text(folder, **_READ_OPTIONS)
    if files.isEmpty():
        raise FileNotFoundError(
            f"{folder} holds neither the input tables nor any JSON file"
        )
    return _parse_messages(files)


def stream_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON files that arrive at new paths under the directory."""
    return _parse_messages(
        file_stream(spark, _FILE_SCHEMA).text(folder, **_READ_OPTIONS)
    )


def _parse_messages(files: DataFrame) -> DataFrame:
    def normalize_record(record: Column) -> Column:
        return F.struct(
            record["eventName"].alias("event_name"),
            to_utc_ntz(record["eventTime"]).alias("event_time"),
            record["s3"].alias("s3"),
        )

    message = F.from_json("value", _MESSAGE_SCHEMA, {"timeZone": "UTC"})
    return files.select(
        F.xxhash64("_metadata.file_path").alias("message_id"),
        to_utc_ntz("_metadata.file_modification_time").alias("received_at"),
        F.transform(message["Records"], normalize_record).alias("records"),
    )
