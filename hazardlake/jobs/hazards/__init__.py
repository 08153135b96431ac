"""Jobs for earthquake, typhoon, dust, fire, flood and drought data."""
