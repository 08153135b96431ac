"""Jobs for surface weather station data."""
