"""Column names and quoting.

Raw field names contain '.', '/', '%', spaces and 'μ', so every reference to a
column by name goes through :func:`q`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight value columns of the stored hourly weather-station table, in stored order.
HOURLY_METRICS = [
    "air_temperature",
    "gust_windspeed",
    "precipitation",
    "relative_humidity",
    "solar_radiation",
    "wind_direction",
    "windspeed",
    "atmospheric_pressure",
]


def q(name: str) -> str:
    """Backtick-quote a column name for use in expressions."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def null_nan(c: Column) -> Column:
    """NaN is not a missing value in Spark; turn it into NULL."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
