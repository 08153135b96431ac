"""Feed code mappings and missing-value sentinels, and the expressions that apply them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

# Sentinels that the feeds use for missing temperatures and for all other missing measurements.
MISSING_TEMPERATURE = -99
MISSING_MEASUREMENT = -9

# Labels for medium-range sky and precipitation codes, and the fallback for unknown codes.
SKY_LABELS = {"WB01": "맑음", "WB02": "구름조금", "WB03": "구름많음", "WB04": "흐림"}
PRECIPITATION_LABELS = {
    "WB00": "강수없음",
    "WB09": "비",
    "WB10": "소나기",
    "WB11": "비/눈",
    "WB12": "눈",
    "WB13": "눈/비",
}
NO_INFORMATION = "정보없음"

# Labels for a warning bulletin's level (in ascending severity), command and type.
WARNING_LEVELS = {"1": "예비", "2": "주의보", "3": "경보"}
WARNING_COMMANDS = {
    "1": "발표",
    "2": "대치",
    "3": "해제",
    "4": "대치해제(자동)",
    "5": "연장",
    "6": "변경",
    "7": "변경해제",
}
WARNING_TYPES = {
    "W": "강풍",
    "R": "호우",
    "C": "한파",
    "D": "건조",
    "O": "해일",
    "N": "지진해일",
    "V": "풍랑",
    "T": "태풍",
    "S": "대설",
    "Y": "황사",
    "H": "폭염",
    "F": "안개",
}
# The command that issues a warning, and those that lift one.
ISSUING_COMMAND = "발표"
LIFTING_COMMANDS = ("해제", "대치해제(자동)", "변경해제")

# Normalize province names in the warning and fire feeds to the names used on maps.
WARNING_PROVINCE_NAMES = {
    "강원도": "강원특별자치도",
    "제주도": "제주특별자치도",
    "전북자치도": "전라북도",
}
FIRE_PROVINCE_NAMES = {"전북특별자치도": "전라북도"}

# Map forecast region IDs to provinces. The first match wins; a trailing * matches by prefix.
REGION_PROVINCE_RULES = (
    (("11B10101",), "서울특별시"),
    (("11C20404",), "세종특별자치시"),
    (("11C20401",), "대전광역시"),
    (("11H10701",), "대구광역시"),
    (("11H20101",), "울산광역시"),
    (("11H20201",), "부산광역시"),
    (("11F20501",), "광주광역시"),
    (("11B20201*", "11A00101*"), "인천광역시"),
    (("11E00101", "11E00102"), "경상북도"),
    (("11B*",), "경기도"),
    (("11C10*",), "충청북도"),
    (("11C20*",), "충청남도"),
    (("11D*",), "강원도"),
    (("11F10*", "21F1*"), "전라북도"),
    (("11F20*", "21F2*"), "전라남도"),
    (("11G0*",), "제주특별자치도"),
    (("11H10*",), "경상북도"),
    (("11H20*",), "경상남도"),
)
OTHER_PROVINCE = "북한"


def lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Return the label for a code, or null if the code is unmapped."""
    label_map = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return try_element_at(label_map, code)


def replace_values(column: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving others unchanged."""
    return coalesce(lookup_label(column, replacements), column)


def numeric_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a numeric code to its label, ignoring a trailing ``.0``; unmapped codes pass through."""
    return coalesce(lookup_label(regexp_replace(code, r"\.0\z", ""), labels), code)


def has_temperatures(*columns: str) -> Column:
    """Check that none of the temperature columns is null or the missing-value sentinel."""
    return reduce(and_, (col(name) != MISSING_TEMPERATURE for name in columns))


def missing_as_zero(column: str) -> Column:
    """Replace the missing-measurement sentinel with 0, preserving nulls."""
    value = col(column)
    return when(value == MISSING_MEASUREMENT, lit(0).cast("tinyint")).otherwise(value)


def missing_as_null(column: str) -> Column:
    """Replace the missing-measurement sentinel with null."""
    return when(col(column) != MISSING_MEASUREMENT, col(column))


def region_province(reg_id: Column) -> Column:
    """Map a forecast region ID to its province or to ``OTHER_PROVINCE``; never returns null."""

    def matches(pattern: str) -> Column:
        return (
            reg_id.startswith(pattern[:-1])
            if pattern.endswith("*")
            else reg_id == pattern
        )

    cases = (
        when(reduce(or_, map(matches, ids)), name)
        for ids, name in REGION_PROVINCE_RULES
    )
    return coalesce(*cases, lit(OTHER_PROVINCE))
