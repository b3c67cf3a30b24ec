"""Data-logger inputs: XML responses of the logger service and CSV files it exports.

XML: ``<response>`` holds 24 ``<node>`` in fixed position order; a node holds
many ``<v t="...">value</v>``, one ``<v>``, or ``<error msg="..."/>``. The
first ``t`` of a node is local wall time ``yyyyMMddTHH:mm:ss``; each later one
is a prefix character and the seconds since the previous value. ``from_xml``
with an array schema reads all three node shapes.

CSV: Windows-1253 text, CRLF lines, ``;``-separated with a header; Date and
Time columns give local wall time; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payloads import text_number
from ..functions.times import is_ambiguous, local_to_utc, local_to_utc_later

ZONE = "Europe/Athens"
MOST_SECONDS = 10**9  # a response covers days; steps that add up to decades are damaged

# Node positions 0-14: measurement channels, in the logger's fixed order.
MEASUREMENT_CHANNELS = [
    "Wind speed 100 Hz", "RH", "Air temperature", "Leaf Wetness",
    "Soil conductivity_25cm", "Soil conductivity_15cm", "Soil conductivity_5cm",
    "Soil temperature_25cm", "Soil temperature_15cm", "Soil temperature_5cm",
    "Soil moisture_25cm", "Soil moisture_15cm", "Soil moisture_5cm",
    "Precipitation", "Pyranometer",
]
# Node positions 15-23: diagnostic channels, in the logger's fixed order.
DIAGNOSTIC_CHANNELS = [
    "Current of Terminal A", "Relative Humidity Internal", "Data Delay", "GSM Signal Strength",
    "Radio Error Rate (Long-Term)", "Radio Error Rate (Short-Term)", "Temperature Internal",
    "Charging Regulator", "Battery Voltage",
]
CHANNELS = MEASUREMENT_CHANNELS + DIAGNOSTIC_CHANNELS

XML_SCHEMA = ("node array<struct<v:array<struct<_t:string,_VALUE:string>>, error:struct<_msg:string>>>, "
              "_corrupt_record string")

# Header names of the exported CSV columns that are read, and their output names.
CSV_COLUMNS = {
    "AIR TEMPERATURE (°C)": "air_temperature",
    "WIND SPEED 100 Hz (m/s)": "wind_speed",
    "Precipitation (mm)": "precipitation",
    "Pyranometer (W/m²)": "pyranometer",
}


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Adds ``__x`` (the parsed body) and ``__ok`` (the body is well-formed XML)."""
    x = F.from_xml("body", XML_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    p = responses.withColumn("__x", x)
    ok = F.col("body").isNotNull() & F.col("__x").isNotNull() & F.col("__x._corrupt_record").isNull()
    return p.withColumn("__ok", ok)


def response_nodes(responses: DataFrame) -> DataFrame:
    """One row per node of every well-formed response: ``position``, ``channel``, ``kind``, ``v``, ``error``."""
    p = parsed_responses(responses).where("__ok")
    n = p.select("response_id", "logger", "requested_at", "window_start",
                 F.posexplode(F.col("__x.node")).alias("position", "__node"))
    names = F.array(*[F.lit(c) for c in CHANNELS])
    return n.select(
        "response_id", "logger", "requested_at", "window_start", F.col("position").cast("int").alias("position"),
        F.get(names, F.col("position")).alias("channel"),
        F.when(F.col("position") < len(MEASUREMENT_CHANNELS), F.lit("measurement")).otherwise(F.lit("diagnostic")).alias("kind"),
        F.col("__node.v").alias("v"), F.col("__node.error._msg").alias("error"),
    )


def decode_readings(responses: DataFrame, zone: str = ZONE) -> DataFrame:
    """Long timed readings per channel from every well-formed response.

    Error nodes give no rows; nodes beyond the known channels have no channel name. A time step that leads out of
    range gives NULL times from there on. The first time is local wall time (the later
    instant when ambiguous); each later instant adds the seconds after the
    prefix character to the previous one.
    """
    nodes = response_nodes(responses).where(F.col("v").isNotNull())
    vals = nodes.select("response_id", "logger", "requested_at", "position", "channel", "kind",
                        F.posexplode("v").alias("idx", "__v"))
    first_local = F.try_to_timestamp(F.col("__v._t"), F.lit("yyyyMMdd'T'HH:mm:ss"))
    delta = F.when(F.col("idx") == 0, F.lit(0)).otherwise(F.expr("substring(__v._t, 2)").try_cast("long"))
    vals = vals.withColumn("__delta", delta).withColumn(
        "__start", F.when(F.col("idx") == 0, local_to_utc_later(first_local, zone)))
    w = Window.partitionBy("response_id", "position").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("__base", F.first("__start", ignorenulls=True).over(w)).withColumn(
        "__offset", F.sum(F.col("__delta").cast("double")).over(w))
    seconds = F.when(F.abs("__offset") < MOST_SECONDS, F.col("__offset").cast("long"))
    ts = F.timestamp_micros(F.unix_micros("__base") + seconds * F.lit(1_000_000))
    return vals.select("response_id", "logger", "requested_at", "position", "channel", "kind",
                       F.col("idx").cast("int").alias("idx"), ts.alias("ts"),
                       F.col("__v._VALUE").alias("value_text"), text_number(F.col("__v._VALUE")).alias("value"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses and nodes set aside: NULL body, malformed XML, and every error node with its message."""
    p = parsed_responses(responses)
    bodies = p.where(~F.col("__ok")).select(
        F.col("response_id").alias("record_id"), F.lit(None).cast("int").alias("position"),
        F.when(F.col("body").isNull(), F.lit("no_body")).otherwise(F.lit("malformed")).alias("reason"),
        F.lit(None).cast("string").alias("detail"))
    errs = response_nodes(responses).where(F.col("error").isNotNull())
    nodes = errs.select(F.col("response_id").alias("record_id"), "position", F.lit("node_error").alias("reason"),
                        F.col("error").alias("detail"))
    return bodies.unionByName(nodes)


def export_lines(exports: DataFrame, charset: str = "windows-1253") -> DataFrame:
    """One row per data line of every exported file: ``path, logger, line, cells, header``."""
    text = F.decode("content", charset)
    lines = F.split(F.regexp_replace(text, "\r\n", "\n"), "\n")
    f = exports.select("path", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("logger"), lines.alias("__lines"))
    f = f.select("path", "logger", F.split(F.element_at("__lines", 1), ";").alias("header"),
                 F.posexplode("__lines").alias("line", "__text"))
    f = f.where((F.col("line") > 0) & (F.length("__text") > 0))
    return f.select("path", "logger", "line", "header", F.split("__text", ";").alias("cells"))


def _cell(name: str):
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col("cells"), pos - 1))


def import_exports(exports: DataFrame, zone: str = ZONE) -> DataFrame:
    """Clean UTC readings from landed CSV exports, one row per file line.

    A temperature, wind or precipitation cell containing '*' is NULL; a
    pyranometer cell containing '*' is 0.0. In the repeated autumn hour the
    first pass in file order is the earlier instant and the second the later;
    the second begins where the clock steps back. Missing cells and times that
    can't be read give NULL.
    """
    lines = export_lines(exports)
    local = F.try_to_timestamp(F.concat_ws(" ", _cell("Date"), _cell("Time")), F.lit("yyyy-MM-dd HH:mm:ss"))
    lines = lines.withColumn("__local", local)
    in_file = Window.partitionBy("path").orderBy("line")
    before = F.last("__local", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    twice = is_ambiguous(F.col("__local"), zone)
    # A step back within the repeated hour, or onto the same time, begins its second pass.
    lines = lines.withColumn("__back", F.coalesce(twice & (F.col("__local") <= before), F.lit(False)))
    second = twice & F.max("__back").over(in_file)
    early = local_to_utc(F.col("__local"), zone)
    ts = F.when(second, early + F.expr("INTERVAL 1 HOUR")).otherwise(early)
    out = []
    for header, name in CSV_COLUMNS.items():
        c = _cell(header)
        flagged = c.contains("*")
        value = text_number(F.trim(c))
        if name == "pyranometer":
            out.append(F.when(flagged, F.lit(0.0)).otherwise(value).alias(name))
        else:
            out.append(F.when(flagged, F.lit(None).cast("double")).otherwise(value).alias(name))
    return lines.select("path", "logger", ts.alias("timestamp"), *out)
