"""Tests for reading notifications from JSON files. Messages are synthetic; some are malformed."""

import json
import os
from datetime import datetime, timezone

import pytest

from tests.settings import NON_UTC_CONFIG
from tillsight.plans.uploads import upload_trigger_job
from tillsight.streaming.notifications import stream_arrival_dedup

RECEIVED_AT = datetime(2024, 3, 10, 2, 45)


def make_notification(*keys, event_name="ObjectCreated:Put"):
    records = [
        {
            "eventName": event_name,
            "eventTime": "2024-03-10T02:30:00.250Z",
            "s3": {
                "bucket": {"name": "sales"},
                "object": {"key": key, "size": 9, "eTag": "x"},
            },
        }
        for key in keys
    ]
    return json.dumps({"Records": records}, indent=2)


@pytest.fixture
def inbox(tmp_path, configure):
    configure(NON_UTC_CONFIG)
    payloads = [
        make_notification("raw/Caf%C3%A9+7/a.csv", "raw/8/b.csv"),
        make_notification("raw/8/b.csv"),
        make_notification("raw/9/c.csv", event_name="ObjectRemoved:Delete"),
        '{"Event": "test"}',
        '{"Records": [{"eventName": ',
    ]
    (tmp_path / "inbox").mkdir()
    for index, payload in enumerate(payloads):
        json_path = tmp_path / "inbox" / f"{index}.json"
        json_path.write_text(payload)
        os.utime(json_path, (RECEIVED_AT.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    return str(tmp_path / "inbox")


def test_upload_trigger_assigns_action_to_every_file(spark, inbox):
    decisions_df = upload_trigger_job(spark, inbox).orderBy("action", "file_key")
    assert decisions_df.select("action", "file_key", "unread_records").collect() == [
        ("ignore", "raw/9/c.csv", 0),
        ("invalid", None, 0),
        ("invalid", None, 0),
        ("start_run", "raw/8/b.csv", 0),
        ("start_run", "raw/Café 7/a.csv", 1),
    ]


def test_stream_dedup_counts_deliveries_with_utc_timestamps(spark, inbox):
    uploaded_at = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert sorted(stream_arrival_dedup(spark, inbox).collect()) == [
        ("sales", "raw/8/b.csv", uploaded_at, 2, RECEIVED_AT, 9),
        ("sales", "raw/Café 7/a.csv", uploaded_at, 1, RECEIVED_AT, 9),
    ]
