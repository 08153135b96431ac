"""Extract row counts and errors from scheduled task logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    when,
)

from hazardlake.functions import messages
from hazardlake.functions.periods import day_of

# Regex templates for row count lines, with a placeholder for the number, and the error line prefix.
COUNTER_PATTERNS = {
    "rows_read": r"INFO - {} rows 데이터를 읽었습니다\.",
    "rows_saved": r"INFO - {} 건 저장되었습니다\.",
    "rows_loaded": r"INFO - 성공적으로 적재된 행 수: {}",
}
ERROR_PREFIX = "ERROR - "
# Counters with more digits are treated as malformed.
MAX_COUNTER_DIGITS = 12


def _extract_log_fragments() -> Column:
    """Extract the rightmost counter or error match from each line in a single pass over the log."""
    counter_patterns = [pattern.format(r"\d+") for pattern in COUNTER_PATTERNS.values()]
    patterns = [*counter_patterns, f"{ERROR_PREFIX}.+"]
    return regexp_extract_all("log_text", lit(f"(?md)^.*({'|'.join(patterns)})"), 1)


def _succeeded() -> Column:
    return col("outcome") == "success"


def build_task_alerts(logs: DataFrame) -> DataFrame:
    """Build one success or failure alert per task attempt, quoting its counters and errors."""
    title = when(_succeeded(), messages.TASK_SUCCEEDED).otherwise(messages.TASK_FAILED)
    excerpt = coalesce(
        array_join(_extract_log_fragments(), "\n"), lit(messages.TASK_LOG_MISSING)
    )
    attempt_columns = ["log_id", "dag_id", "run_id", "task_id", "ended_at"]
    return logs.select(*attempt_columns, title.alias("title"), excerpt.alias("excerpt"))


def build_load_report(logs: DataFrame) -> DataFrame:
    """Aggregate attempts, failures and row counts per job, task and day."""

    def sum_counter(pattern: str) -> Column:
        counter_regex = "^" + pattern.format(rf"(\d{{1,{MAX_COUNTER_DIGITS}}})") + r"\z"
        row_count = regexp_extract(fragment, counter_regex, 1).cast("bigint")
        return F.sum(when(fragment.rlike(counter_regex), row_count).otherwise(0))

    fragment = col("fragment")
    # Count each attempt once after the explode: exactly one of its rows has index 0 or null.
    is_first_row = coalesce(col("index"), lit(0)) == 0
    return (
        logs.select(
            "*", posexplode_outer(_extract_log_fragments()).alias("index", "fragment")
        )
        .groupBy("dag_id", "task_id", day_of("ended_at").alias("day"))
        .agg(
            count_if(is_first_row).alias("attempts"),
            count_distinct("run_id").alias("runs"),
            count_if(is_first_row & ~_succeeded()).alias("failed_attempts"),
            count_if(isnull("log_text")).alias("missing_logs"),
            *(
                sum_counter(pattern).alias(name)
                for name, pattern in COUNTER_PATTERNS.items()
            ),
            count_if(fragment.startswith(ERROR_PREFIX)).alias("error_lines"),
        )
    )
