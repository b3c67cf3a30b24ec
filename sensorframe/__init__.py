"""sensorframe: Spark jobs for soil, water-quality and weather telemetry.

Every job is a plain function over DataFrames. Ingest jobs decode landed
device messages, logger responses and forecast bodies; cleaning jobs null out
implausible readings and resample them onto hourly grids; analysis jobs
profile, decompose, scale, window and score the stored hourly series; the
streaming jobs keep the stored tables current as new rows land.
"""

__all__ = ["session", "columns"]
