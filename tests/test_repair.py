"""Test repair of malformed keys against a row-by-row reference implementation."""

import re
import string
import unicodedata
from collections import Counter

from snapgrid.sources.tables import SNAPSHOT_TABLES
from snapgrid.store import jobs
from snapgrid.store.repair import RepairedSnapshots
from tests.compare import assert_same_rows
from tests.samples import make_edge_case_tables, parse_day, write_tables

ASCII_UPPERCASE_MAP = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def repair_key(raw_date, raw_code):
    day, code = (
        unicodedata.normalize("NFKC", text or "").strip().translate(ASCII_UPPERCASE_MAP)
        for text in (raw_date, raw_code)
    )
    if re.fullmatch(r"....-..-..|..../../..", day):
        day = day[:4] + day[5:7] + day[8:]
    return day if parse_day(day) else None, code or None


def test_malformed_keys_are_repaired_or_quarantined_and_logged(spark, tmp_path):
    records = make_edge_case_tables()
    malformed_dates = [
        "2025/08/05",
        "2025-08/05",
        "２０２５－０８－０６",
        "\u300020250807",
        "2025-02-30",
    ]
    records["ratings"] += [
        {"target_date": day, "code": " new\t"} for day in malformed_dates
    ]
    data_dir = write_tables(tmp_path / "data", records)
    output_dir = str(tmp_path / "output")
    log_df = jobs.repair_snapshot_keys(spark, data_dir, output_dir)
    store = RepairedSnapshots(spark, output_dir)

    expected = []
    for table in SNAPSHOT_TABLES:
        rows = [
            tuple(map(record.get, table.schema().names))
            for record in records[table.name]
        ]
        row_counts = Counter(row[:2] for row in rows)
        repaired_keys = {raw_key: repair_key(*raw_key) for raw_key in row_counts}
        valid_rows = [
            (*repaired_keys[row[:2]], *row[2:])
            for row in rows
            if all(repaired_keys[row[:2]])
        ]
        assert_same_rows(store.table(table).read(spark), valid_rows)
        invalid_rows = [row for row in rows if not all(repaired_keys[row[:2]])]
        assert_same_rows(store.quarantine(table).read(spark), invalid_rows)
        variant_counts = Counter(repaired_keys.values())
        for raw_key, (day, code) in repaired_keys.items():
            entry = table.name, *raw_key, parse_day(day), code
            if not (day and code):
                expected.append((*entry, "unusable", row_counts[raw_key], None))
            elif raw_key != (day, code):
                expected.append(
                    (
                        *entry,
                        "repaired",
                        row_counts[raw_key],
                        variant_counts[day, code] > 1,
                    )
                )
    assert {entry[-1] for entry in expected} == {None, False, True}
    assert_same_rows(log_df, expected)
