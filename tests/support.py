"""Helpers for building small synthetic inputs (rows and responses) and comparing results."""

from __future__ import annotations

import csv
import json
import math
import os
import time
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazardlake import examples, sql_definitions
from hazardlake.cli import JOBS
from hazardlake.sources.tables import SCHEMAS, Source
from hazardlake.storage import Warehouse

at = datetime.fromisoformat
day = date.fromisoformat

# Every job as a callable taking a session and a source directory, using the SQL definitions' dates.
SAMPLE_RUNS = JOBS | {name: getattr(examples, name) for name in examples.__all__}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def text_body(*lines: str, ending: str = "\n") -> str:
    return ending.join(["#START7777", "# header", *lines, "#7777END", ""])


def json_body(**fields: object) -> str:
    return json.dumps(fields, ensure_ascii=False)


def _elements(tag: str, records: Iterable[Mapping[str, object]]) -> str:
    inner_xml = (
        "".join(f"<{name}>{value}</{name}>" for name, value in r.items())
        for r in records
    )
    return "".join(f"<{tag}>{fields}</{tag}>" for fields in inner_xml)


def notices_body(*records: Mapping[str, object]) -> str:
    return f"<response><notices>{_elements('info', records)}</notices></response>"


def items_body(*records: Mapping[str, object]) -> str:
    return (
        f"<response><body><items>{_elements('item', records)}</items></body></response>"
    )


class LakeFixture:
    """A test data lake with a warehouse and source tables that are populated one file at a time."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.source_dir = str(folder / "source")
        self.warehouse_dir = str(folder / "warehouse")
        self._files = count(1)
        self._response_ids = count(1)
        self._began = time.time() - 3600
        for table in SCHEMAS:
            Path(self.source_dir, f"{table}.parquet").mkdir(parents=True)
            self.add(table)

    @property
    def source(self) -> Source:
        return Source(self.spark, self.source_dir)

    @property
    def warehouse(self) -> Warehouse:
        """A fresh view of the warehouse's current state."""
        return Warehouse(self.spark, self.warehouse_dir)

    def add(
        self, table: str, *records: Mapping[str, object], **defaults: object
    ) -> None:
        """Atomically append a Parquet file with the latest mtime. Omitted columns are null."""
        file_number = next(self._files)
        temp_path = Path(self.source_dir, f"{table}.parquet", f"_{file_number:04d}")
        merged_records = [{**defaults, **record} for record in records]
        pq.write_table(
            pa.Table.from_pylist(merged_records, arrow_schema(table)), temp_path
        )
        os.utime(temp_path, (self._began + file_number, self._began + file_number))
        temp_path.rename(temp_path.with_name(f"{file_number:04d}.parquet"))

    def respond(
        self, feed, body, run_at="2024-08-14 06:00", subject=None, office=1, status=200
    ):
        """Append a feed response as the latest arrival and return its ID."""
        response_id = next(self._response_ids)
        request = {
            "feed": feed,
            "office_id": office,
            "subject": subject,
            "run_at": at(run_at),
        }
        self.add(
            "feed_responses", request, response_id=response_id, status=status, body=body
        )
        return response_id

    def run(self, job, **options) -> DataFrame:
        """Run a stateful job that persists its tables in this warehouse."""
        return job(self.spark, self.source_dir, self.warehouse_dir, **options)

    def query(self, job, **options) -> DataFrame:
        """Run a job on the source tables without any warehouse state."""
        return job(self.spark, self.source_dir, **options)

    def exported(self, name: str, separator: str = ",") -> list[dict[str, str]]:
        """Read all CSV files under an export directory with the standard library reader."""
        records = []
        for path in sorted(Path(self.warehouse_dir, "export", name).rglob("*.csv")):
            with path.open(encoding="utf-8", newline="") as csv_file:
                records += csv.DictReader(csv_file, delimiter=separator)
        return records

    def rewritten_by(self, job, **options) -> dict[str, set[str]]:
        """Run a job and return the partitions that received new files, keyed by table name."""
        tables_before = self.warehouse.release.tables
        self.run(job, **options)
        new_paths = {
            name: set(table.paths).difference(
                tables_before[name].paths if name in tables_before else ()
            )
            for name, table in self.warehouse.release.tables.items()
        }
        return {
            name: {p.partition("/")[2] for p in paths}
            for name, paths in new_paths.items()
            if paths
        }


def read_sample_rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def _row_sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point noise cannot change the order."""
    exact_values = [
        (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
    ]
    return [repr(exact_values), [round(v, 6) for v in row if isinstance(v, float)]]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting specific columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(v is None, 0 if v is None else v) for v in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def evaluate_column_function(spark, function, *texts, column: str = "value") -> list:
    """Apply a column function to each input string and collect the results."""
    df = spark.createDataFrame(
        [(text,) for text in texts], f"{column} string"
    ).coalesce(1)
    return [row[0] for row in df.select(function(df[column])).collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(source_dir: str | Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the source tables and return its column names and rows."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    result = connection.execute(statement)
    return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, source_dir: str | Path, name: str) -> None:
    columns, expected = run_sql(source_dir, sql_definitions.load(name))
    assert result_df.columns == columns
    assert_same_rows(rows(result_df), expected)
