"""Province names and map codes, from the manually maintained sheets in ``region_mappings``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by

from hazardlake.functions.parsing import first_word
from hazardlake.operators.skew import lookup_join

# Mapping sheets: map codes and forecast towns, warning map codes, and province name aliases.
ISO_SHEET = "iso"
WARNING_SHEET = "warning"
ALIAS_SHEET = "alias"


def get_sheet_entries(mappings: DataFrame, sheet: str) -> DataFrame:
    """Return the rows of the given mapping sheet."""
    return mappings.filter(col("sheet") == sheet)


def build_map_code_lookup(
    mappings: DataFrame, sheet: str = ISO_SHEET, key: str = "region_name"
) -> DataFrame:
    """Build a ``key`` to ``code`` lookup, keeping the last entry per key even if its code is null."""
    entries = get_sheet_entries(mappings, sheet)
    return entries.groupBy(key).agg(max_by("code", "entry_no").alias("code"))


def with_map_code(
    df: DataFrame, name_col: str, code_lookup: DataFrame, code_col: str
) -> DataFrame:
    """Look up the map code for ``name_col`` and add it as ``code_col``, preserving the row count."""
    joined = lookup_join(
        df, code_lookup.toDF(name_col, code_col), [name_col], df.columns, "left"
    )
    return joined.select(*df.columns, code_col)


def build_alias_lookup(mappings: DataFrame) -> DataFrame:
    """Map each alias to one standard province name and flag aliases with conflicting entries."""
    standard_name = col("region_name")
    return (
        get_sheet_entries(mappings, ALIAS_SHEET)
        .groupBy("raw_sido")
        .agg(
            max_by(standard_name, "entry_no").alias("standard_sido"),
            (~F.min(standard_name).eqNullSafe(F.max(standard_name))).alias(
                "alias_conflict"
            ),
        )
    )


def with_raw_province(gauges: DataFrame) -> DataFrame:
    """Extract the raw province name from each gauge's address, dropping gauges with no address."""
    return gauges.filter(col("addr").isNotNull()).withColumn(
        "raw_sido", first_word("addr")
    )


def with_standard_province(df: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Add ``sido`` using a non-recursive alias lookup, falling back to ``raw_sido``."""
    joined = lookup_join(df, alias_lookup, ["raw_sido"], df.columns, "left")
    return joined.withColumn("sido", coalesce("standard_sido", "raw_sido"))


def build_spelling_report(
    rain_gauges: DataFrame, alias_lookup: DataFrame, code_lookup: DataFrame
) -> DataFrame:
    """Report the standard name, map code and gauge count for each province spelling in addresses."""
    gauge_counts = (
        with_raw_province(rain_gauges)
        .groupBy("raw_sido")
        .agg(count("*").alias("gauge_count"))
    )
    resolved = with_map_code(
        with_standard_province(gauge_counts, alias_lookup),
        "sido",
        code_lookup,
        "iso_code",
    )
    return resolved.select(
        "raw_sido", "sido", "iso_code", "gauge_count", "alias_conflict"
    ).fillna({"alias_conflict": False})
