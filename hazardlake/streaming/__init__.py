"""Structured Streaming jobs over the files that arrive in an input table.

They are called like the batch jobs, and resume from the checkpoint in ``warehouse_dir``. Their
results do not depend on micro-batch boundaries.
"""

from hazardlake.streaming.alerts import stream_emergency_alerts, stream_flood_alerts
from hazardlake.streaming.earthquakes import stream_earthquake_refresh
from hazardlake.streaming.forecasts import stream_latest_short_forecast
from hazardlake.streaming.readings import (
    stream_basin_level_counts,
    stream_readings_upsert,
)
from hazardlake.streaming.weather_warnings import (
    stream_current_warnings,
    stream_seasonal_warnings,
    stream_warning_changes,
)

__all__ = [
    "stream_basin_level_counts",
    "stream_current_warnings",
    "stream_earthquake_refresh",
    "stream_emergency_alerts",
    "stream_flood_alerts",
    "stream_latest_short_forecast",
    "stream_readings_upsert",
    "stream_seasonal_warnings",
    "stream_warning_changes",
]
