"""Small synthetic test datasets, with many intentionally malformed values."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from snapgrid.sources.tables import (
    CUSTOMER,
    EVENTS,
    FORECAST_COLUMNS,
    LISTINGS,
    RATING_LINES,
    RATINGS,
    REPORT_REQUESTS,
    SCORE_COLUMNS,
    VALUATION_LINES,
    VALUATION_METRICS,
    VALUATION_UPDATES,
    VALUATIONS,
    Snapshots,
    Table,
)

NAN, INF = float("nan"), float("inf")
Record = dict[str, object]

TABLES = (
    LISTINGS,
    VALUATIONS,
    RATINGS,
    VALUATION_UPDATES,
    VALUATION_LINES,
    RATING_LINES,
    REPORT_REQUESTS,
    EVENTS,
    CUSTOMER,
)

_DAYS = (
    "20250630 20250731 20250801 20250804 20250805 20250806 20250807 20250808 "
    "20250820 20250825 20250829 20250908 20250910 20250912"
).split()
_INVALID_DAYS = (
    None,
    "",
    "2025-08-05",
    "2025805",
    "20250832",
    "２０２５０８０５",
    "20250805\n",
    "00000101",
)
_CODES = (
    None,
    "",
    "0001",
    "0005",
    "001a",
    "001A",
    " 001A",
    "００１Ａ",
    "7",
    "8",
    "9",
    "～",
    "𠮷",
)
_TEXTS = (
    *(
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "a/b",
        "a,b",
        "a|b",
        'say "hi"',
        '"',
        "back\\slash\\",
    ),
    *("#note", "two\nlines", "cr\r\nlf", "cr\r", "\ttab", "null", "\ufeffmark"),
    *("株式", "～", "𠮷", "x" * 5000),
)
_NUMBERS = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -3.5,
    5e-05,
    1e-4,
    12345678.9,
    1e7,
    1e16,
    2.5e16,
    0.1 + 0.2,
)
_DATE_RANGE_SPECS = (
    *(
        "20250805",
        "20250801-0831",
        " 20250801 -\t0804\u3000",
        "20250731-20250908",
        "20250802-0803",
    ),
    *(
        "00010101-99991231",
        "20251228-0105",
        "20250808-0804",
        "20240201-0229",
        "20250201-0229",
        "",
    ),
    *(
        "2025-08-01",
        "2025825",
        "20250801-",
        "２０２５０８０１",
        "00000101",
        "15821010",
        "\x1f20250805",
    ),
)
_CSV_LINES = (
    "",
    " ",
    "target_date,code,sector,price,per,yield_rate,pbr,roe,earning_yield",
    '"target_date"',
    "20250912,0001,a,1,2.5,-3,007,,0.0",
    '"20250916"," 001A","a,""b""\n",1,"2","",,,',
    '20250916,"",a,1,2,3,4,5,6',
    "20250931,0001,a,1,2,3,4,5,6",
    '20250916,0001,a,"1,234.0",2,3,4,5,6',
    *(
        f"20250917,0001,a,{n},2,3,4,5,6"
        for n in ("--", "NaN", "1e3", "1.", ".5", "+1", " 1", "１")
    ),
    "20250916,0001,a,1,2,3,4,5",
    "20250916,0001,a,1,2,3,4,5,6,",
    '20250916,0001,"a,1,2,3,4,5,6',
    '20250916,0001,a"b,1,2,3,4,5,6',
    '20250916,0001,"a"b,1,2,3,4,5,6',
)
_JSON_MEMBERS = (
    '"rating":"\\u0041\\n \\ud842\\udfb7","sales":1,"profit":-1.5e3,"scale":9223372036854775807',
    '"rating":null,"sales":123456789012345678901234567890,"profit":0.1,"risk":-4',
    '"extra":{"code":5,"scale":"x"},"Scale":"x","list":[1,{"a":null}]',
    *(
        '"rating":1',
        '"rating":["A"]',
        '"sales":"1"',
        '"sales":true',
        '"profit":{}',
        '"scale":"1"',
    ),
    *('"scale":1.0', '"scale":1e2', '"scale":9223372036854775808', '"scale":false'),
    *(
        '"sales":NaN',
        '"scale":01',
        "'scale':1",
        "scale:1",
        '"scale":1,',
        '"rating":"a\tb"',
    ),
)
_JSON_LINES = (
    *(
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        "{}",
        '{"target_date":"20250916","code":"0001"',
    ),
    '[{"target_date":"20250916","code":"0001"}]',
    '{"target_date":"20250916","code":"0001"} tail',
    '{"target_date":"20250916","code":"0001"},{"code":"0005"}',
    ' {"code":"","target_date":20250916} ',
    '{"target_date":20250916.0,"code":"0001"}',
    '{"target_date":"2025-09-16","code":"0001"}',
    '{"target_date":"20250916","code":1}',
    *(
        f'{{"target_date":"20250916","code":"0001",{members}}}'
        for members in _JSON_MEMBERS
    ),
)


def parse_day(text: str | None) -> date | None:
    """Parse a ``YYYYMMDD`` string, returning ``None`` if it is not a valid date."""
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def make_df(
    spark: SparkSession, table: Table, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from values for the space-separated ``columns``; other columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema())


def write_file(data_dir: Path, table: Table, records: Sequence[Record]) -> None:
    """Append one Parquet file to a table under ``data_dir``."""
    table_dir = Path(table.location(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, records_by_table: Mapping[str, Sequence[Record]]
) -> str:
    """Write every table to ``data_dir``; tables missing from ``records_by_table`` are empty."""
    for table in TABLES:
        write_file(data_dir, table, records_by_table.get(table.name, []))
    return str(data_dir)


def make_small_market(spark: SparkSession) -> Snapshots:
    """Build five securities around 1 and 4 August, each a different row split or retention case."""
    listings = [
        ("20250731", "1001", "Alpha", "a0"),
        ("20250801", "1001", "Alpha", "a1"),
        ("20250804", "1001", "Alpha", "a2"),
        ("20250805", "1001", "Alpha", "a3"),
        ("20250801", "1002", "Beta", "b1"),
        ("20250804", "1002", "Beta", None),
        ("20250801", "1003", "Gamma", "g1"),
        ("20250804", "1003", "GammaHD", "g2"),
        ("20250801", "1005", "Eps", "e1"),
        ("20250804", "1005", "Eps", "e2"),
        ("20250801", "130A", "Delta", "d1"),
    ]
    valuations = [
        ("20250731", "1001", "Tech", 99.0),
        ("20250801", "1001", "Tech", 100.0),
        ("20250802", "1001", "Tech", 77.0),
        ("20250804", "1001", "Tech", 101.5),
        ("20250801", "1002", "Bank", 50.0),
        ("20250801", "1003", "Food", 10.0),
        ("20250804", "1003", "Food", 11.0),
        ("20250801", "130A", "Tech", 12345678.9),
        ("20250804", "9999", "Tech", 1.0),
    ]
    ratings = [
        ("20250801", "1001", 3),
        ("20250804", "1001", 4),
        ("20250804", "1002", 2),
        ("20250801", "1005", 1),
        ("20250804", "1005", 5),
    ]
    return Snapshots(
        make_df(spark, LISTINGS, "target_date code name nikkeiurl", listings),
        make_df(spark, VALUATIONS, "target_date code sector price", valuations),
        make_df(spark, RATINGS, "target_date code scale", ratings),
    )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate all tables with many duplicates, ties, nulls, invalid keys and edge-case values."""
    rng = random.Random(seed)

    def maybe_replace(
        value: object, alternatives: Sequence, keep_prob: float = 0.75
    ) -> object:
        return value if rng.random() < keep_prob else rng.choice(alternatives)

    def make_keys(days: Sequence[str] = _DAYS) -> list[Record]:
        return [
            {"target_date": maybe_replace(day, _INVALID_DAYS, 0.93), "code": code}
            for day in days
            for code in _CODES
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
        ]

    def add_duplicates(records: list[Record]) -> list[Record]:
        all_records = records + rng.sample(records, len(records) // 12)
        return rng.sample(all_records, len(all_records))

    def make_listing(key: Record) -> Record:
        quick_url = rng.choice(
            ["", None, f"page {(_CODES.index(key['code']) + seed) // 3}"]
        )
        urls = {"nikkeiurl": rng.choice(_TEXTS), "sbiurl": maybe_replace(None, _TEXTS)}
        return (
            key
            | urls
            | {
                "quickurl": quick_url,
                "name": maybe_replace(f"name {key['code']}", _TEXTS),
            }
        )

    def make_valuation(key: Record) -> Record:
        metrics = {
            name: maybe_replace(rng.randint(1, 9) / 2, _NUMBERS)
            for name in VALUATION_METRICS
        }
        return key | metrics | {"sector": maybe_replace("a", _TEXTS, 0.85)}

    def make_rating(key: Record) -> Record:
        grade = maybe_replace(rng.choice("AABCDE"), [None, "", "--", "a", "A ", "Ａ"])
        forecasts = {
            name: maybe_replace(float(rng.randint(1, 2)), _NUMBERS)
            for name in FORECAST_COLUMNS
        }
        scores = {
            name: rng.choice([*range(1, 11)] * 3 + [None]) for name in SCORE_COLUMNS
        }
        return key | forecasts | scores | {"rating": grade}

    def make_update(update_id: int, key: Record) -> Record:
        delay = timedelta(
            hours=6 * rng.randint(0, 40), microseconds=maybe_replace(0, [-1, 1])
        )
        fetched_at = datetime(2025, 8, 7, tzinfo=UTC) + delay
        withdrawn = rng.random() < 0.25
        metadata = {
            "update_id": update_id,
            "fetched_at": fetched_at,
            "withdrawn": withdrawn,
        }
        return metadata | (key if withdrawn else make_valuation(key))

    def make_request(request_id: int, date_spec: str) -> Record:
        return {
            "request_id": request_id,
            "requested_at": datetime(2025, 9, rng.randint(1, 3), tzinfo=UTC),
            "date_spec": date_spec,
            "workbook": rng.choice([None, "MarketData", "", "desk"]),
            "sheet_name": rng.choice([None, "StockData_統合", *"abcd"]),
        }

    def make_event() -> Record:
        event_time = datetime(2023, 12, 31) + timedelta(hours=12 * rng.randint(0, 18))
        return {
            "ts": maybe_replace(event_time, [None, event_time - timedelta.resolution]),
            "user_id": rng.choice([None, 1, 2, 3, 4]),
            "event_type": maybe_replace(rng.choice(["view", "click"]), _TEXTS),
            "value": maybe_replace(rng.random(), _NUMBERS),
        }

    def make_line_records(lines: Sequence[str]) -> list[Record]:
        return [
            {"line_id": i, "file_name": "f", "raw_line": line}
            for i, line in enumerate(lines * 2)
        ]

    return {
        "listings": add_duplicates([make_listing(key) for key in make_keys()]),
        "valuations": add_duplicates(
            [make_valuation(key) for key in make_keys([*_DAYS, "20250802"])]
        ),
        "ratings": add_duplicates([make_rating(key) for key in make_keys()]),
        "valuation_updates": add_duplicates(
            [make_update(*pair) for pair in enumerate(make_keys() + make_keys())]
        ),
        "valuation_lines": make_line_records(_CSV_LINES),
        "rating_lines": make_line_records(_JSON_LINES),
        "report_requests": [
            make_request(*pair) for pair in enumerate(_DATE_RANGE_SPECS * 3)
        ],
        "events": add_duplicates([make_event() for _ in range(80)]),
        "customer": [
            {"c_custkey": 1, "c_name": "one", "c_mktsegment": "a"},
            {"c_custkey": 2},
        ],
    }


def _to_arrow_table(table: Table, records: Sequence[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema()))
