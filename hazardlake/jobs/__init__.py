"""Batch jobs. Each takes a SparkSession and a source directory, and returns a DataFrame.

Most also accept ``warehouse_dir``. Jobs that share this directory build on each other's tables;
if it is omitted, a job creates a new warehouse in the cluster's shared directory. All of a job's
table writes are committed together, so an interrupted job can safely be rerun.
"""

from hazardlake.jobs.alerts.emergencies import (
    emergency_alerts,
    emergency_message_archive,
    emergency_type_classifier,
)
from hazardlake.jobs.alerts.floods import (
    flood_alerts,
    flood_collection_run,
    flood_notice_archive,
    flood_notice_check,
)
from hazardlake.jobs.alerts.task_logs import task_load_report, task_log_alerts
from hazardlake.jobs.dashboards import dashboard_publish
from hazardlake.jobs.forecasts.provider import (
    provider_comparison_mart,
    provider_forecast_load,
)
from hazardlake.jobs.forecasts.verification import (
    forecast_bias_correction,
    medium_forecast_verification,
    provider_accuracy,
    rain_chance_reliability,
    short_forecast_revisions,
)
from hazardlake.jobs.gauges.rainfall import (
    heavy_rain_clusters,
    province_mapping_refresh,
    rainfall_collection_run,
    rainfall_day_over_day,
    rainfall_gap_fill,
    rainfall_local_summary,
    rainfall_rolling_totals,
)
from hazardlake.jobs.gauges.registers import (
    gauge_csv_round_trip,
    gauge_register_changes,
    level_gauge_refresh,
    rain_gauge_refresh,
)
from hazardlake.jobs.gauges.rivers import (
    approx_level_percentiles,
    basin_worst_gauges,
    gauge_fault_detection,
    high_water_episodes,
    next_day_level_model,
    rain_before_high_water,
    rating_curve_fit,
    water_level_collection_run,
    water_level_detail,
    water_level_summary,
)
from hazardlake.jobs.hazards.board import province_hazard_board
from hazardlake.jobs.hazards.earthquakes import (
    earthquake_catalog_refresh,
    earthquake_sequences,
    earthquake_triggered_refresh,
)
from hazardlake.jobs.hazards.indices import (
    drought_index_archive,
    drought_index_extremes,
    fire_risk_index_load,
)
from hazardlake.jobs.hazards.scorecard import (
    disaster_scorecard,
    dust_day_count,
    flood_drought_running_totals,
    forest_fire_count,
    typhoon_count,
)
from hazardlake.jobs.intake.landed_files import (
    landed_files_intake,
    landing_folder_intake,
)
from hazardlake.jobs.intake.validation import (
    feed_outages,
    latest_landed_response,
    response_validation,
)
from hazardlake.jobs.stations.observations import (
    daily_observations_load,
    observation_collection_run,
    same_day_anomaly,
    same_day_history_mart,
    station_climate_groups,
    temperature_spells,
    weather_stations_merge,
)
from hazardlake.jobs.weather_warnings.current import (
    current_warnings_load,
    current_warnings_mart,
    current_warnings_on_change,
    warning_alert_digests,
    warning_changes,
)
from hazardlake.jobs.weather_warnings.history import (
    approx_warned_regions,
    heat_warning_verification,
    seasonal_warning_summary,
    warning_collection_run,
    warning_episodes,
    warning_history_load,
    warnings_in_force_daily,
)

__all__ = [
    "approx_level_percentiles",
    "approx_warned_regions",
    "basin_worst_gauges",
    "current_warnings_load",
    "current_warnings_mart",
    "current_warnings_on_change",
    "daily_observations_load",
    "dashboard_publish",
    "disaster_scorecard",
    "drought_index_archive",
    "drought_index_extremes",
    "dust_day_count",
    "earthquake_catalog_refresh",
    "earthquake_sequences",
    "earthquake_triggered_refresh",
    "emergency_alerts",
    "emergency_message_archive",
    "emergency_type_classifier",
    "feed_outages",
    "fire_risk_index_load",
    "flood_alerts",
    "flood_collection_run",
    "flood_drought_running_totals",
    "flood_notice_archive",
    "flood_notice_check",
    "forecast_bias_correction",
    "forest_fire_count",
    "gauge_csv_round_trip",
    "gauge_fault_detection",
    "gauge_register_changes",
    "heat_warning_verification",
    "heavy_rain_clusters",
    "high_water_episodes",
    "landed_files_intake",
    "landing_folder_intake",
    "latest_landed_response",
    "level_gauge_refresh",
    "medium_forecast_verification",
    "next_day_level_model",
    "observation_collection_run",
    "provider_accuracy",
    "provider_comparison_mart",
    "provider_forecast_load",
    "province_hazard_board",
    "province_mapping_refresh",
    "rain_before_high_water",
    "rain_chance_reliability",
    "rain_gauge_refresh",
    "rainfall_collection_run",
    "rainfall_day_over_day",
    "rainfall_gap_fill",
    "rainfall_local_summary",
    "rainfall_rolling_totals",
    "rating_curve_fit",
    "response_validation",
    "same_day_anomaly",
    "same_day_history_mart",
    "seasonal_warning_summary",
    "short_forecast_revisions",
    "station_climate_groups",
    "task_load_report",
    "task_log_alerts",
    "temperature_spells",
    "typhoon_count",
    "warning_alert_digests",
    "warning_changes",
    "warning_collection_run",
    "warning_episodes",
    "warning_history_load",
    "warnings_in_force_daily",
    "water_level_collection_run",
    "water_level_detail",
    "water_level_summary",
    "weather_stations_merge",
]
