"""Jobs for rain and river gauges."""
