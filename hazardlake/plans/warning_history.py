"""Warning bulletin history: labels, seasonal counts and episodes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    date_format,
    date_sub,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    substring,
    trunc,
    when,
    xxhash64,
    year,
)

from hazardlake.functions import codes
from hazardlake.functions.audit import audit_columns
from hazardlake.functions.periods import day_of, hours, season
from hazardlake.sources.responses import LINEAGE_COLUMNS

# UTC offset of Korean time. Bulletin feed timestamps are assumed to be UTC.
KOREAN_TIME_OFFSET_HOURS = 9
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_SIZE_BITS = 14

MONTH_KEY = ("year", "month", "season", "wrn_id")
_WARNING_KEY = ["reg_id", "wrn_id"]


def bulletins_to_history(
    bulletins: DataFrame, offset_hours: int = KOREAN_TIME_OFFSET_HOURS
) -> DataFrame:
    """Convert parsed bulletins to history rows with local times and labels for known codes."""
    offset = hours(offset_hours)
    audit = audit_columns("run_at", col("tm_fc") + offset, col("tm_in") + offset)
    return bulletins.withColumns(audit).select(
        *LINEAGE_COLUMNS,
        (col("tm_ef") + offset).alias("tm_ef"),
        "stn_id",
        "reg_id",
        codes.replace_values(col("wrn_id"), codes.WARNING_TYPES).alias("wrn_id"),
        codes.numeric_label(col("wrn_lvl"), codes.WARNING_LEVELS).alias("wrn_lvl"),
        codes.numeric_label(col("wrn_cmd"), codes.WARNING_COMMANDS).alias("wrn_cmd"),
        "wrn_grd",
        "cnt",
        "rpt",
        *audit,
    )


def _aggregate_by_month(history: DataFrame, **metrics: Column) -> DataFrame:
    return (
        history.groupBy(
            year("tm_ef").alias("year"), F.month("tm_ef").alias("month"), "wrn_id"
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("season", season(col("month")))
        .select(*MONTH_KEY, *metrics)
    )


def build_seasonal_summary(history: DataFrame) -> DataFrame:
    """Count history rows per month and warning type, including duplicates from reloads."""
    return _aggregate_by_month(history, total_warnings=F.count("*"))


def dated_bulletins(history: DataFrame) -> DataFrame:
    """Keep bulletins with an effective time and drop ``data_key``, which distinguishes reloads."""
    return history.dropna(subset=["tm_ef"]).drop("data_key")


def count_bulletins(bulletins: DataFrame) -> DataFrame:
    """Count all bulletins and those that issue a warning, per month and warning type."""
    is_issuance = col("wrn_cmd") == codes.ISSUING_COMMAND
    return _aggregate_by_month(
        bulletins, bulletin_count=F.count("*"), issued_count=count_if(is_issuance)
    )


def summed_counts(counts: DataFrame, more: DataFrame) -> DataFrame:
    """Sum two ``count_bulletins`` results computed from disjoint sets of bulletins."""
    totals = (
        F.sum(name).alias(name) for name in counts.columns if name not in MONTH_KEY
    )
    return counts.unionByName(more).groupBy(*MONTH_KEY).agg(*totals)


def estimate_warned_regions(history: DataFrame) -> DataFrame:
    """Estimate the distinct region count for each warning type per month, per year and overall.

    A single scan builds one HyperLogLog sketch per month, and these are merged for longer periods.
    """
    month = date_format("month", "yyyy-MM")
    return (
        history.dropna(subset=[*_WARNING_KEY, "tm_ef"])
        .groupBy("wrn_id", trunc(day_of("tm_ef"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            # Hash first because the sketch would ignore an empty ID.
            hll_sketch_agg(xxhash64("reg_id"), SKETCH_SIZE_BITS).alias("regions"),
        )
        .withColumn("period", explode(array(month, substring(month, 1, 4), lit("all"))))
        .groupBy("wrn_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("regions")).alias("region_estimate"),
        )
    )


def _merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive warning intervals per key, splitting after each lift event.

    An interval begins at time ``at``. It may contain a warning start and may end with a lift event.
    ``any_level`` is its overall maximum level, and ``top_level`` the maximum from the warning start.
    The output rows are also intervals, each with the ``previous_lift`` time for its key.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_start = col("previous_start")
    previous_lift = col("previous_lift")
    already_active = coalesce(
        previous_start > previous_lift, previous_start.isNotNull()
    )
    level = when(already_active, col("any_level")).otherwise(col("top_level"))
    return (
        intervals.withColumns(
            {
                "previous_start": F.max("started_at").over(preceding_window),
                "previous_lift": F.max("ended_at").over(preceding_window),
            }
        )
        .groupBy(*keys, "previous_lift")
        .agg(
            F.min("at").alias("at"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("any_level").alias("any_level"),
            F.max(level).alias("top_level"),
        )
    )


def build_episodes(history: DataFrame) -> DataFrame:
    """Sessionize bulletins into issue-to-lift episodes per region and type, with their peak level.

    Merging runs in two stages to handle skew, so a frequently warned region is not sorted in a
    single task. Events are first merged within each month. Only the intervals at a month boundary,
    at most two per month, are then merged across months.
    """
    command = col("wrn_cmd")
    levels = array(*map(lit, codes.WARNING_LEVELS.values()))
    is_start = col("issues") & ~col("lifts")
    events = (
        history.dropna(subset=[*_WARNING_KEY, "tm_ef"])
        .groupBy(*_WARNING_KEY, col("tm_ef").alias("at"))
        .agg(
            bool_or(command.isin(*codes.LIFTING_COMMANDS)).alias("lifts"),
            bool_or(command == codes.ISSUING_COMMAND).alias("issues"),
            F.max(array_position(levels, col("wrn_lvl")).cast("int")).alias(
                "any_level"
            ),
        )
        .withColumns(
            {
                "month": trunc(day_of("at"), "month"),
                "started_at": when(is_start, col("at")),
                "ended_at": when(col("lifts"), col("at")),
                "top_level": when(is_start, col("any_level")),
            }
        )
    )
    # An interval between two lift events in the same month is complete, so it gets its own key.
    complete_key = when(col("previous_lift").isNotNull(), col("ended_at"))
    monthly_intervals = _merge_intervals(events, [*_WARNING_KEY, "month"]).withColumn(
        "complete", complete_key
    )
    duration = col("ended_at") - col("started_at")
    return (
        _merge_intervals(monthly_intervals, [*_WARNING_KEY, "complete"])
        .dropna(subset=["started_at"])
        .select(
            *_WARNING_KEY,
            "started_at",
            "ended_at",
            duration.cast("interval minute").cast("bigint").alias("minutes"),
            get(levels, col("top_level") - 1).alias("top_level"),
        )
    )


def explode_warning_days(warning_episodes: DataFrame, last_day: date) -> DataFrame:
    """Explode episodes into one row per region, type and active ``day``, through ``last_day``."""
    start_day = day_of("started_at")
    end_day = least(day_of("ended_at"), lit(last_day))
    started = warning_episodes.filter(start_day <= last_day)
    return started.select(
        *_WARNING_KEY, explode(sequence(start_day, end_day)).alias("day")
    ).distinct()


def count_daily_active_warnings(
    warning_episodes: DataFrame, last_day: date
) -> DataFrame:
    """Count regions with an active warning and episodes started and ended, per day and type.

    Episodes are not exploded into days. A region is active on a day if its warning carried over
    from the previous day or a new one starts that day. The carry-over count is a running total over
    one row per day.
    """
    start_day = day_of("started_at")
    end_day = day_of("ended_at")

    def build_event(day: Column, start_flag: int, is_carried_over: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(start_flag).alias("starts"),
            is_carried_over.alias("old"),
        )

    events = inline(
        array(
            build_event(start_day, 1, lit(False)),
            build_event(end_day, 0, start_day < end_day),
        )
    )
    event_days = (
        warning_episodes.select(*_WARNING_KEY, events)
        .filter(col("day") <= last_day)
        .groupBy(*_WARNING_KEY, "day")
        .agg(
            F.sum("starts").alias("started"),
            F.sum(1 - col("starts")).alias("ended"),
            bool_or("old").alias("lasted_the_night"),
        )
        .groupBy("wrn_id", col("day").alias("busy_day"))
        .agg(
            F.sum("started").alias("started"),
            F.sum("ended").alias("ended"),
            count_if(~col("lasted_the_night")).alias("newly_warned"),
        )
    )
    day_window = Window.partitionBy("wrn_id").orderBy("busy_day")
    net_change = col("started") - col("ended")
    forward_fill_end = coalesce(
        date_sub(lead("busy_day").over(day_window), 1), lit(last_day)
    )

    def zero_unless_event_day(count: Column) -> Column:
        return when(col("day") == col("busy_day"), count).otherwise(0)

    return (
        event_days.withColumns(
            {
                "open": F.sum(net_change).over(day_window),
                "quiet_until": forward_fill_end,
            }
        )
        .withColumn("day", explode(sequence("busy_day", "quiet_until")))
        .select(
            "day",
            "wrn_id",
            (
                col("open") + zero_unless_event_day(col("newly_warned") - net_change)
            ).alias("region_count"),
            zero_unless_event_day(col("started")).alias("started_count"),
            zero_unless_event_day(col("ended")).alias("ended_count"),
        )
        .filter(col("region_count") > 0)
    )
