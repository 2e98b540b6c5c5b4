"""Small input tables with dirty data, ties and extreme values.

All rows, file contents and object keys are synthetic, and many are deliberately corrupted.
Outlet 1 is a hot key in every table: it has about a third of the rows, files, uploads and filters.
"""

import random
from datetime import date, datetime, timedelta
from functools import cache
from urllib.parse import quote_plus

from tests.building import (
    HEADER,
    date_range,
    make_sales_csv,
    history,
    message,
    make_event_record,
    make_sale,
    make_upload,
)
from tillsight.config import PRODUCT_CODES, THERAPY_AREAS

_DIRTY_VALUES = {
    "datum": [
        *(
            None,
            "",
            "n/a",
            " 3/4/2023",
            "3/4/2023\n",
            "2023-03-04",
            "3/4/23",
            "３/４/２０２３",
        ),
        *("2/29/2023", "13/1/2023", "0/1/2023", "1/1/0000", "03/04/2023", "2/29/2020"),
    ],
    "sale_year": [None, 2019, 0, -1, 2**31 - 1],
    "sale_month": [None, 0, 13, -1, 2, 2**31 - 1],
    "weekday_name": [None, "Sun", "sunday", "Sunday ", "Samstag", "Saturday"],
    "chain_id": [None, 2, 99],
    "m01ae": [None, -50, 4000],
    "n05c": [None, "-0.005"],
    "r06": [None, "250.125"],
}
_AMOUNTS = [0, 0, 1, 1, 2, 3, "0.005", "2.5", "7.333"]
_DELAYS = [0, 0, 1, 7, 30, 31, 200, -2]
_DIRTY_CSV_VALUES = [
    *(
        "",
        " ",
        "n/a",
        '"3,5"',
        " 4.5 ",
        '" 2 "',
        "-",
        "1e3",
        ".5",
        "5.",
        "+1",
        "１",
        "\t1",
        "-0",
    ),
    *("3.0", "007", "0.0005", "2147483648", '""', '"a ""b"", c"', 'a""b'),
]
_EVENT_NAMES = ["ObjectCreated:Put"] * 9 + [
    "ObjectCreated:Copy",
    "ObjectRemoved:Delete",
    None,
]
_KEY_PREFIXES = [
    *["raw/One+1/"] * 4,
    *("raw/Two+2/", "raw/Two%202/", "raw//", "raw/", "RAW/a/", "raw%2Fb/"),
]
_KEY_SUFFIXES = [
    *(
        "a.csv",
        "b+c.csv",
        "a%2Bb.csv",
        "100%+final.csv",
        "half%2",
        "bad%E2%82.csv",
        "%e5%ba%97",
    ),
    *(
        "twice%2520coded",
        "%ED%A0%80",
        "%C0%AF%FF",
        "é%C3",
        "%F0%9F%93",
        "deep/er.csv",
        "",
        "%%41",
    ),
]


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    files = _generate_sales_files(rng)
    regions = ["North", "North", "north", "South ", None]
    years = [
        None,
        [],
        [2023],
        [2024, 2022, 2024],
        [None, 2025, 1999],
        [None],
        [2022, 2023, 2024],
    ]
    return {
        "daily_sales": _generate_daily_sales(rng),
        "sales_files": files,
        "upload_events": _generate_upload_events(rng, files),
        "dashboard_filters": [
            {
                "filter_id": filter_id,
                "outlet_id": outlet_id,
                "selected_years": years[filter_id % len(years)],
            }
            for filter_id, outlet_id in enumerate(
                [1] * 70 + sorted([*range(2, 21)] * len(years))
            )
        ],
        "outlets": [
            {
                "outlet_id": outlet_id,
                "outlet_name": f"Outlet {outlet_id}",
                "chain_id": 3,
                "region_name": regions[outlet_id % 5],
            }
            for outlet_id in range(1, 15)
        ],
        "chains": [
            {"chain_id": 1, "chain_name": "First"},
            {"chain_id": 2, "chain_name": None},
        ],
        "therapy_map": [
            {
                "product_code": code if code.startswith("r") else code.upper(),
                "therapy": area.name,
            }
            for area in THERAPY_AREAS
            for code in area.codes
        ],
    }


def _generate_daily_sales(rng: random.Random) -> list[dict]:
    def generate_sales(
        outlet_id: int, start_date: date, n_days: int, error_rate: float, **overrides
    ) -> list[dict]:
        rows = []
        for day in date_range(start_date, n_days):
            is_low_season = (day.year + outlet_id) % 2 and day.month in (4, 5, 6, 12)
            amounts = _AMOUNTS[:5] if is_low_season else _AMOUNTS
            columns = {code: rng.choice(amounts) for code in PRODUCT_CODES}
            for column, values in _DIRTY_VALUES.items():
                if rng.random() < error_rate:
                    columns[column] = rng.choice(values)
            row = make_sale(day, outlet_id=outlet_id, **(columns | overrides))
            row["loaded_at"] += timedelta(days=rng.choice(_DELAYS), hours=1)
            if rng.random() > error_rate:
                rows.append(row)
        return rows

    history_start = date(2021, 12, 20)
    rows = [
        *generate_sales(1, history_start, 1400, 0.02),
        *generate_sales(1, date(2023, 3, 1), 500, 0.02),
        *generate_sales(2, history_start, 1400, 0),
        *generate_sales(3, date(2022, 6, 1), 1150, 0.01, chain_id=None),
        *generate_sales(4, date(2022, 1, 1), 200, 0, r03=None),
        *generate_sales(4, date(2024, 2, 1), 200, 0),
        *generate_sales(5, date(2023, 1, 1), 120, 0, sale_year=None),
        *generate_sales(6, date(2024, 12, 1), 120, 0, sale_month=13),
        *history(99, outlet_id=7),
        *history(100, outlet_id=8),
        *history(800, 1, outlet_id=9, **dict.fromkeys(PRODUCT_CODES[1:], 1)),
        *history(130, 0, outlet_id=10),
        *history(110, outlet_id=11, **dict.fromkeys(PRODUCT_CODES)),
        *history(9, 0, outlet_id=12),
        *history(40, -3, outlet_id=13),
        *history(10, 0, first=date(2022, 12, 22), outlet_id=14),
        *history(45, "1234567.895", outlet_id=14),
        make_sale(
            date(2023, 1, 1),
            outlet_id=15,
            **dict.fromkeys(PRODUCT_CODES, "999999999.999"),
        ),
        make_sale(date(2023, 5, 1), outlet_id=16, datum="1/1/0001"),
        make_sale(date(2023, 5, 2), outlet_id=16, datum="12/31/9999"),
        *history(2, outlet_id=17, datum=None),
    ]
    rows += rng.choices([row for row in rows if row["outlet_id"] in (1, 3)], k=100)
    rows += [rows[500]] * 300
    rng.shuffle(rows)
    return rows


def _generate_sales_files(rng: random.Random) -> list[dict]:
    def generate_dirty_csv() -> str:
        n_rows = rng.choice([60, 100, 110, 130])
        total = rng.choice([1, "1.0", 2])
        clean_csv = make_sales_csv(n_rows, total, date(2022, 11, 1))
        header, *records = (line.split(",") for line in clean_csv.splitlines())
        for fields in records:
            if rng.random() < 0.2:
                fields[rng.randrange(1, 12)] = rng.choice(_DIRTY_CSV_VALUES)
            if rng.random() < 0.004:
                fields[:2] = rng.choice(
                    [("", "1"), ("11/1/2022", "5"), (fields[0], "-9")]
                )
        column_order = rng.sample(range(12), 12) if rng.random() < 0.3 else range(12)
        header_variants = (
            [name, f" {name.upper()} ", f'"{name.lower()}"'] for name in header
        )
        header = list(map(rng.choice, header_variants))
        lines = [
            ",".join(fields[index] for index in column_order)
            for fields in (header, *records)
        ]
        lines[0] += rng.choice(["", "", ",Note", ",datum", ",,Note,Note"])
        lines[5] += ',"late, ""recounted""",surplus'
        lines.insert(rng.randrange(len(lines)), "")
        line_ending = rng.choice(["\n", "\r\n"])
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        return bom + line_ending.join(lines) + rng.choice(["", line_ending])

    csv_texts = [generate_dirty_csv() for _ in range(45)]
    upload_times = [
        datetime(2024, 3, 10, 1, 50) + timedelta(minutes=20 * step) for step in range(9)
    ]
    outlet_ids = [1, 1, 1, 2, 3, 4, 5, 6, 7]
    files = [
        make_upload(index, rng.choice(outlet_ids), text, rng.choice(upload_times))
        for index, text in enumerate(csv_texts)
    ]
    edge_case_csvs = [
        *(
            "",
            "\r\n\n",
            HEADER,
            f"{HEADER}\n \n1/1/2023,1",
            make_sales_csv(120).replace(",", ";"),
        ),
        make_sales_csv(2001),
        make_sales_csv(120).replace("R06", "Other"),
        make_sales_csv(120, "0.000000001"),
    ]
    for index, text in enumerate(edge_case_csvs):
        files.append(make_upload(100 + index, 10 + index, make_sales_csv(100)))
        files.append(make_upload(200 + index, 10 + index, text))
    rng.shuffle(files)
    return files


def _generate_upload_events(rng: random.Random, files: list[dict]) -> list[dict]:
    records = [
        make_event_record(quote_plus(file["object_key"], safe="/"), file["uploaded_at"])
        for file in files
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    # Cluster uploads around a year boundary, a quarter boundary and a DST transition.
    boundary_times = [
        datetime(2024, 1, 1),
        datetime(2024, 4, 1),
        datetime(2024, 3, 10, 2, 30),
    ]
    for _ in range(500):
        prefix = rng.choice(_KEY_PREFIXES)
        minutes = 5 * rng.randint(-20, 20)
        offset = timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1]))
        records.append(
            make_event_record(
                rng.choice([prefix + rng.choice(_KEY_SUFFIXES)] * 20 + [None, ""]),
                rng.choice([rng.choice(boundary_times) + offset] * 20 + [None]),
                rng.choice(_EVENT_NAMES),
                rng.choice(["lake"] * 9 + ["other", None]),
                rng.choice([1, 2, None]),
            )
        )
    records += (
        rng.choices(records, k=100) + [None, {"event_name": "ObjectCreated:Put"}] * 3
    )
    rng.shuffle(records)
    batches = [None, [], [records[0]] * 2]
    while records:
        batch_size = min(len(records), rng.choice([1, 1, 1, 2, 3]))
        batches.append([records.pop() for _ in range(batch_size)])
    start_time = datetime(2024, 3, 9)
    received_times = (
        start_time + timedelta(microseconds=rng.randrange(10**12)) for _ in batches
    )
    return list(map(message, batches, received_times))
