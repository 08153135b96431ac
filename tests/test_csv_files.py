"""Tests for CSV export round trips and external CSV ingestion."""

import math
from pathlib import Path

from hazardlake import jobs
from hazardlake.sources.csv_files import read_csv
from hazardlake.storage import Export
from tests.support import at, day, rows, values

# Synthetic values that commonly break CSV parsing.
EDGE_CASE_VALUES = [
    "a,b;c",
    'say "hi"',
    '"',
    '""',
    "end\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "NULL",
    "007",
]


def test_csv_round_trip_preserves_text_and_whitespace(lake):
    texts = [*EDGE_CASE_VALUES, " padded ", "\n", "#1", "한글 🌧", None]
    pairs = [(text, text) for text in texts]
    df = lake.spark.createDataFrame(pairs, "first string, last string")
    export = Export("texts", separator=";")
    export.replace(lake.warehouse, df)
    assert rows(export.read(lake.warehouse, df.schema)) == rows(df)


def test_gauge_round_trip_restores_types_and_trims_strings(lake):
    timestamp = at("1999-12-31 23:59:59.000001")
    gauges = [
        {"obs_id": n, "obs_name": f"\t{text} "}
        for n, text in enumerate([*EDGE_CASE_VALUES, ""])
    ]
    time_fields = {
        "first_at": timestamp,
        "data_key": timestamp,
        "opened_at": day("0999-01-02"),
    }
    common_fields = {"kind": "rain", **time_fields}
    lake.add(
        "gauges",
        *gauges,
        lat=0.1 + 0.2,
        lon=math.nan,
        attn_level=1e-300,
        **common_fields,
    )

    loaded_df = lake.run(jobs.gauge_csv_round_trip)
    assert rows(loaded_df, "obs_id", "obs_name") == list(
        enumerate([*EDGE_CASE_VALUES, None])
    )
    assert set(
        rows(loaded_df, "lat", "lon", "attn_level", "opened_at", "first_at", "last_at")
    ) == {(0.1 + 0.2, None, 1e-300, day("0999-01-02"), timestamp, None)}
    csv_path = min(Path(lake.warehouse_dir, "export/gauges").glob("*.csv"))
    assert csv_path.read_text(encoding="utf-8").startswith('"obs_id","kind",')


def test_read_csv_by_prefix_handles_mixed_date_formats_and_bom(spark, tmp_path):
    files = {
        "rain_1.csv": '﻿"d","t","s"\r\n"2024-08-01","2024-08-01 06:30:15.25",a\r\n',
        "rain_2.csv": (
            "d,t,s\n20240802,202408020630,b\n20240803,20240803 06:30:15.25,c\n0231,soon,\n"
        ),
        "level_1.csv": "d,t,s\n20240804,,other\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert rows(
        read_csv(spark, f"{tmp_path}/rain_*", "d date, t timestamp_ntz, s string")
    ) == [
        (day("2024-08-01"), at("2024-08-01 06:30:15.250"), "a"),
        (day("2024-08-02"), at("2024-08-02 06:30"), "b"),
        (day("2024-08-03"), at("2024-08-03 06:30:15.250"), "c"),
        (None, None, None),
    ]


def test_euc_kr_archive_import_is_idempotent(lake, tmp_path):
    archive_path = tmp_path / "archive.csv"
    text = "office_id,anldt,anlrst,anlval,hjdcd,data_key\n1,20230105,가뭄,-2.5,80,2023-01-12\n"
    archive_path.write_bytes(text.encode("euc-kr"))
    for _ in range(2):
        result_df = lake.run(
            jobs.drought_index_archive,
            existing_csv=str(archive_path),
            encoding="EUC-KR",
        )
        assert rows(result_df) == [
            (1, day("2023-01-05"), "가뭄", -2.5, "80", at("2023-01-12"))
        ]
    assert lake.spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_province_aliases_load_from_sheet_csv(lake, tmp_path):
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_text("no,sheet,name,code,town,raw\n1,alias,North,,,N\n")
    lake.add("gauges", {"obs_id": 1, "kind": "rain", "addr": "N hill"})
    resolved_df = lake.run(jobs.province_mapping_refresh, sheet_csv=str(sheet_path))
    assert values(resolved_df, "sido") == ["North"]
