"""Helpers for building small input tables. All test data is synthetic."""

import itertools
import uuid
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillsight.config import PRODUCT_CODES

HEADER = "datum,M01AB,M01AE,N02BA,N02BE,N05B,N05C,R03,R06,Year,Month,Weekday Name"

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us")
_S3_OBJECT_TYPE = pa.struct(
    {
        "bucket": pa.struct({"name": _TEXT}),
        "object": pa.struct({"key": _TEXT, "size": _ID}),
    }
)
_EVENT_RECORD_TYPE = pa.struct(
    {"event_name": _TEXT, "event_time": _MOMENT, "s3": _S3_OBJECT_TYPE}
)
_TABLE_SCHEMAS = {
    "daily_sales": {
        **dict.fromkeys(["line_id", "outlet_id", "chain_id"], _ID),
        "datum": _TEXT,
        **dict.fromkeys(PRODUCT_CODES, pa.decimal128(12, 3)),
        **dict.fromkeys(["sale_year", "sale_month"], pa.int32()),
        "weekday_name": _TEXT,
        "loaded_at": _MOMENT,
    },
    "sales_files": {
        "file_id": _ID,
        "outlet_id": _ID,
        "object_key": _TEXT,
        "uploaded_at": _MOMENT,
        "csv_text": _TEXT,
    },
    "upload_events": {
        "message_id": _ID,
        "received_at": _MOMENT,
        "records": pa.list_(_EVENT_RECORD_TYPE),
    },
    "dashboard_filters": {
        "filter_id": _ID,
        "outlet_id": _ID,
        "selected_years": pa.list_(pa.int32()),
    },
    "outlets": {
        "outlet_id": _ID,
        "outlet_name": _TEXT,
        "chain_id": _ID,
        "region_name": _TEXT,
    },
    "chains": {"chain_id": _ID, "chain_name": _TEXT},
    "therapy_map": {"product_code": _TEXT, "therapy": _TEXT},
}
_ids = itertools.count(1)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[name]))


def write_tables(data_dir: Path, parts: int = 3, **tables: list[dict]) -> str:
    """Append rows to Parquet tables in ``data_dir``, splitting large inputs into ``parts`` files."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_files = parts if len(rows) > 20 else 1
        for part in range(n_files):
            file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(make_arrow_table(name, rows[part::n_files]), file_path)
    return str(data_dir)


def format_datum(day: date) -> str:
    return f"{day.month}/{day.day}/{day.year:04d}"


def date_range(first: date, n_days: int) -> list[date]:
    return [first + timedelta(offset) for offset in range(n_days)]


def make_sale(
    day: date, total: object = 10, outlet_id: int = 1, **columns: object
) -> dict:
    """Build a valid sales row, loaded on ``day``, with ``total`` under the first product code."""
    row = {
        "line_id": next(_ids),
        "outlet_id": outlet_id,
        "chain_id": 1,
        "datum": format_datum(day),
        **dict.fromkeys(PRODUCT_CODES, 0),
        "m01ab": total,
        "sale_year": day.year,
        "sale_month": day.month,
        "weekday_name": f"{day:%A}",
        "loaded_at": datetime.combine(day, time(23)),
        **columns,
    }
    return row | {
        code: Decimal(str(row[code])) for code in PRODUCT_CODES if row[code] is not None
    }


def history(
    n_days: int, total: object = 10, first: date = date(2023, 1, 1), **columns
) -> list[dict]:
    """Build valid sales rows for consecutive days."""
    return [make_sale(day, total, **columns) for day in date_range(first, n_days)]


def make_sales_csv(
    n_days: int, total: object = 10, first: date = date(2023, 1, 1)
) -> str:
    """Build a valid sales CSV covering consecutive days."""
    records = (
        f"{format_datum(day)},{total},0,0,0,0,0,0,0,{day.year},{day.month},{day:%A}"
        for day in date_range(first, n_days)
    )
    return "\n".join([HEADER, *records]) + "\n"


def make_upload(
    file_id: int, outlet_id: int, csv_text: str, uploaded_at: datetime | None = None
) -> dict:
    """Build a ``sales_files`` row. By default, the upload time increases with ``file_id``."""
    return {
        "file_id": file_id,
        "outlet_id": outlet_id,
        "object_key": f"raw/Café & Co+ {outlet_id}/daily history.csv",
        "uploaded_at": uploaded_at or datetime(2024, 1, 1) + timedelta(hours=file_id),
        "csv_text": csv_text,
    }


def make_event_record(
    key, event_time, event_name="ObjectCreated:Put", bucket="lake", size=100
) -> dict:
    s3_object = {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}
    return {"event_name": event_name, "event_time": event_time, "s3": s3_object}


def message(records: list | None, received_at: datetime = datetime(2025, 1, 1)) -> dict:
    return {"message_id": next(_ids), "received_at": received_at, "records": records}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file to its modification time, to detect changes to a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
