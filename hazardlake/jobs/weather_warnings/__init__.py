"""Jobs for weather warning data."""
