"""Read and write quoted CSV files with a header, for exchange with other teams and tools."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    rpad,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hazardlake.functions.parsing import finite_or_null, strip, to_text, to_time
from hazardlake.session import session_setting

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_options(separator: str) -> dict[str, str]:
    """Return ``DataFrameWriter.csv`` options: UTF-8, all values quoted, microsecond timestamps."""
    return {
        **_DIALECT,
        "sep": separator,
        "lineSep": "\n",
        "quoteAll": "true",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }


def _parse_compact_timestamp(cell: Column) -> Column:
    """Parse ``yyyyMMdd`` followed by an optional full or partial time, with or without colons."""
    digits = translate(substring_index(strip(cell), ".", 1), " T:", "")
    padded = when(length(digits).isin(8, 10, 12, 14), rpad(digits, 14, "0"))
    fraction = concat(lit("0"), regexp_extract(cell, r"\.\d{1,6}", 0)).cast(
        "decimal(7,6)"
    )
    return to_time(padded, "yyyyMMddHHmmss") + make_dt_interval(secs=fraction)


def _cast_cell(cell: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return cell
    if isinstance(dtype, DateType | TimestampNTZType):
        iso_value = when(cell.contains("-"), cell.try_cast(dtype))
        return iso_value.otherwise(_parse_compact_timestamp(cell).cast(dtype))
    value = cell.try_cast(dtype)
    return finite_or_null(value) if isinstance(dtype, DoubleType) else value


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    separator: str = ",",
    encoding: str = "UTF-8",
    from_path: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, directories or glob patterns such as ``rainfall_*`` using ``schema``.

    Each file's header is skipped, including any byte order mark. Empty and unparseable values
    become null, strings are unchanged, and dates and timestamps are accepted with or without
    dashes. ``from_path`` names additional partition columns, which are read as strings.

    Strings may contain line breaks, so only files without string columns are split across tasks.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    names = dict.fromkeys([*(field.name for field in fields), *from_path])
    has_strings = any(isinstance(field.dataType, StringType) for field in fields)
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in names])
    )
    reader = reader.options(
        **_DIALECT, sep=separator, encoding=encoding, multiLine=has_strings
    )
    raw_df = reader.csv(paths if isinstance(paths, str) else list(paths)).select(*names)
    return raw_df.withColumns(
        {f.name: _cast_cell(col(f.name), f.dataType) for f in fields}
    )


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim every string column and convert the resulting empty strings to null."""
    trimmed = {
        name: to_text(col(name)) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(trimmed)


def allow_legacy_charsets(spark: SparkSession) -> AbstractContextManager[None]:
    """Let actions in this context use encodings that Spark rejects by default, such as EUC-KR."""
    return session_setting(spark, "spark.sql.legacy.javaCharsets", "true")
