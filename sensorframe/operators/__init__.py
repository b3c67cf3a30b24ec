"""Relational operators over time series: dedup, resample, fill, grids, profiles, windows, scaling, upsert."""
