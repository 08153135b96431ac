"""Jobs for short-range, medium-range and secondary-provider forecasts."""
