"""Hourly forecast API bodies landed as JSON text, in two shapes.

Flat bodies are an object with an ``hourly`` array; nested bodies are a bare
array of entries with values three levels deep. Error bodies are objects
(``cod``/``message`` or ``Code``/``Message``). Bodies are parsed to VARIANT,
so absent, null and mistyped fields become NULL cells instead of failing the
batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payloads import variant_number, variant_text

SECONDS = (-62_135_596_800, 253_402_300_799)  # the first and last second of the years 1 to 9999, UTC

# Output column -> JSON path of one flat hourly entry.
FLAT_FIELDS = {
    "temp": "$.temp",
    "pressure": "$.pressure",
    "humidity": "$.humidity",
    "dew_point": "$.dew_point",
    "uvi": "$.uvi",
    "clouds": "$.clouds",
    "visibility": "$.visibility",
    "wind_speed": "$.wind_speed",
    "wind_deg": "$.wind_deg",
    "wind_gust": "$.wind_gust",
}

# Output column -> JSON path of one nested entry.
NESTED_FIELDS = {
    "temp": "$.Temperature.Value",
    "dew_point": "$.DewPoint.Value",
    "wind_speed": "$.Wind.Speed.Value",
    "wind_deg": "$.Wind.Direction.Degrees",
    "wind_gust": "$.WindGust.Speed.Value",
    "uvi": "$.UVIndex",
    "rh": "$.RelativeHumidity",
    "precipitation": "$.TotalLiquid.Value",
    "rain": "$.Rain.Value",
    "snow": "$.Snow.Value",
    "ice": "$.Ice.Value",
    "clouds": "$.CloudCover",
    "solar_irradiance": "$.SolarIrradiance.Value",
    "evapotranspiration": "$.Evapotranspiration.Value",
}


def _num(v: Column, path: str) -> Column:
    return variant_number(F.try_variant_get(v, path, "variant"))


def _instant(path: str) -> Column:
    """The entry's epoch seconds as a timestamp; NULL if they lie outside the years 1 to 9999."""
    seconds = F.try_variant_get("__e", path, "long")
    return F.timestamp_seconds(F.when(seconds.between(*SECONDS), seconds))


def _parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("__v", F.try_parse_json("body"))


def _is_error(v: Column, code: str, message: str) -> Column:
    return F.try_variant_get(v, f"$.{code}", "variant").isNotNull() | F.try_variant_get(v, f"$.{message}", "variant").isNotNull()


def flat_rejects(df: DataFrame) -> DataFrame:
    """Flat bodies set aside, with ``reason`` and ``detail`` (the API message when there is one)."""
    p = _parsed(df)
    hourly = F.try_variant_get("__v", "$.hourly", "array<variant>")
    is_object = F.try_variant_get("__v", "$", "map<string,variant>").isNotNull()
    error = is_object & _is_error(F.col("__v"), "cod", "message")
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("__v").isNull(), F.lit("malformed"))
              .when(error, F.lit("api_error"))
              .when(hourly.isNull(), F.lit("no_hourly")))
    detail = F.when(error, variant_text(F.try_variant_get("__v", "$.message", "variant")))
    return p.select("*", reason.alias("reason"), detail.alias("detail")).where(F.col("reason").isNotNull()).drop("__v")


def flatten_flat(df: DataFrame, first_n: int | None = None) -> DataFrame:
    """One typed row per hourly entry of every usable flat body (``idx`` is the 0-based position).

    Error bodies and bodies without an ``hourly`` array give no rows.
    ``first_n`` keeps only the first entries of each body.
    """
    p = _parsed(df)
    hourly = F.try_variant_get("__v", "$.hourly", "array<variant>")
    is_object = F.try_variant_get("__v", "$", "map<string,variant>").isNotNull()
    usable = p.where(hourly.isNotNull() & ~(is_object & _is_error(F.col("__v"), "cod", "message")))
    entries = hourly if first_n is None else F.slice(hourly, 1, first_n)
    e = usable.select("response_id", "site", "fetched_at", F.posexplode(entries).alias("idx", "__e"))
    return e.select(
        "response_id", "site", "fetched_at", F.col("idx").cast("int").alias("idx"),
        _instant("$.dt").alias("timestamp"),
        *[_num(F.col("__e"), path).alias(name) for name, path in FLAT_FIELDS.items()],
    )


def nested_rejects(df: DataFrame) -> DataFrame:
    """Nested bodies set aside: NULL, unparsable, or an object (an API error) instead of an array."""
    p = _parsed(df)
    is_array = F.try_variant_get("__v", "$", "array<variant>").isNotNull()
    error = ~is_array & _is_error(F.col("__v"), "Code", "Message")
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("__v").isNull(), F.lit("malformed"))
              .when(error, F.lit("api_error"))
              .when(~is_array, F.lit("not_array")))
    detail = F.when(error, variant_text(F.try_variant_get("__v", "$.Message", "variant")))
    return p.select("*", reason.alias("reason"), detail.alias("detail")).where(F.col("reason").isNotNull()).drop("__v")


def flatten_nested(df: DataFrame, first_n: int | None = None) -> DataFrame:
    """One typed row of fourteen fields per entry of every array body; absent paths give NULL."""
    p = _parsed(df)
    entries = F.try_variant_get("__v", "$", "array<variant>")
    usable = p.where(entries.isNotNull())
    if first_n is not None:
        entries = F.slice(entries, 1, first_n)
    e = usable.select("response_id", "site", "fetched_at", F.posexplode(entries).alias("idx", "__e"))
    return e.select(
        "response_id", "site", "fetched_at", F.col("idx").cast("int").alias("idx"),
        _instant("$.EpochDateTime").alias("timestamp"),
        *[_num(F.col("__e"), path).alias(name) for name, path in NESTED_FIELDS.items()],
    )
