"""Chat alert templates. Jobs write rendered messages to outbox tables; nothing is sent here."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

NOT_AVAILABLE = "N/A"

# Message templates in the format that the chat channels expect. Placeholders refer to columns.
WARNING_DIGEST = (
    "|| 특보 {heading} || 현재시각: {run_at} || \n"
    "\n"
    "==================================\n"
    "{blocks}\n"
    "=================================="
)
WARNING_HEADINGS = {"issued": "발생", "lifted": "해제"}
WARNING_BLOCK = (
    "지역 : {reg_up_ko}\n"
    "상세 위치 : {reg_ko}\n"
    "발효시간 : {tm_ef}\n"
    "특보명 : {wrn_id}\n"
    "수준 : {wrn_lvl}\n"
    "----------------------------------"
)
FLOOD_ALERT = (
    "*{kind}*\n"
    "발표 일시: {ancdt}\n"
    "발표자: {ancnm}\n"
    "예보 번호: {notice_no}\n"
    "지점: {obsnm}\n"
    "강명: {rvrnm}\n"
    "현재 일시: {sttcurdt}\n"
    "현재 수위: {sttcurhgt}\n"
    "현재 해발 수위: {sttcursealvl}\n"
    "주의 지역: {wrnaranm}"
)
EMERGENCY_ALERT = (
    "<긴급 재난 문자 알림!>\n\n"
    "<지역> \n{area}\n\n"
    "<발생 시간> \n{crt_dt}\n\n"
    "<긴급단계> \n{urgency}\n\n"
    "<재해 구분명> \n{disaster_type}\n\n"
    "<내용> \n{content}"
)
TASK_SUCCEEDED = "Process Success :sunny:"
TASK_FAILED = "Process Failed :cloud:"
TASK_LOG_MISSING = "로그 정보가 없습니다."


def render_template(layout: str, **overrides: Column) -> Column:
    """Fill a template's placeholders from string columns or ``overrides``; nulls become ``N/A``."""
    parts = []
    for literal, field, _, _ in Formatter().parse(layout):
        parts.append(lit(literal))
        if field:
            parts.append(coalesce(overrides.get(field, field), lit(NOT_AVAILABLE)))
    return concat(*parts)
