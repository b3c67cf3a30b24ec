"""Jobs over the landed device messages: decoding, masking, dedup and landing quality.

Every job reads the whole ``raw_messages`` table (or a lookback of it) and
works on all devices at once. The feed specification (``metric_rules``) is a
fixed, small table and is broadcast to the joins that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import mask_by_columns, signed
from ..functions.payloads import flat_entries, flat_texts, once, payload_object, rejection_reason, text_number, variant_number, variant_text
from ..operators.dedup import first_delivery
from ..operators.grid import tick_grid
from ..session import job
from ..sources.messages import decoded_messages, latest_arrival, scan_lookback as scan_rows, with_text
from ..sources.tables import read_table
from .feeds import DOCUMENT_FEEDS


def _tables(spark: SparkSession, base: str):
    return (read_table(spark, base, "raw_messages"), read_table(spark, base, "devices"),
            read_table(spark, base, "metric_rules"))


@job
def scan_lookback(spark: SparkSession, base: str, as_of=None, past_hours: float = 24) -> DataFrame:
    """Rows that arrived within ``past_hours`` before ``as_of`` (default: the latest arrival), repeats kept."""
    raw = read_table(spark, base, "raw_messages")
    return scan_rows(raw, latest_arrival(raw) if as_of is None else as_of, past_hours)


def payload_fields(decoded: DataFrame) -> DataFrame:
    """One row per (message, flattened field): ``field``, ``v`` (variant). ``{}`` gives one row with NULLs."""
    return decoded.select("*", F.explode_outer(flat_entries(F.col("m"))).alias("__e")).select(
        *[c for c in decoded.columns if c != "m"], F.col("__e.key").alias("field"), F.col("__e.value").alias("v"))


@job
def parse_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every usable payload decoded into one row per message and flattened field.

    A message counts once (its first delivery); missing, malformed and
    non-object payloads give no rows; nested keys become ``parent.child``.
    """
    raw = read_table(spark, base, "raw_messages").select("msg_id", "device", "seq", "arrived_at", "payload")
    no_field = F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("text"))  # the row of {}
    entries = once(flat_texts(F.col("objectJSON")), lambda e: F.when(F.size(e) == 0, F.array(no_field)).otherwise(e))
    fields = first_delivery(with_text(raw)).select("msg_id", "device", "arrived_at", F.explode_outer(entries).alias("e"))
    return fields.where(F.col("e").isNotNull()).select("msg_id", "device", "arrived_at", F.col("e.key").alias("field"), F.col("e.text").alias("value_text"),
                         text_number(F.col("e.text")).alias("value"))


def _document_rules(rules: DataFrame) -> DataFrame:
    return F.broadcast(rules.where(F.col("feed").isin(DOCUMENT_FEEDS)).select("feed", "raw_field", "metric", "lo", "hi", "agg"))


@job
def mask_range(spark: SparkSession, base: str) -> DataFrame:
    """Every parsed reading with a rule for its feed, NULLed outside the rule's inclusive range."""
    raw, devices, rules = _tables(spark, base)
    fields = payload_fields(decoded_messages(raw)).join(devices.select("device", "feed"), "device")
    r = _document_rules(rules)
    j = fields.join(r, (fields["feed"] == r["feed"]) & (fields["field"] == r["raw_field"]))
    raw_value = variant_number(F.col("v"))
    return j.select("msg_id", "field", "device", "arrived_at", "metric", raw_value.alias("raw"),
                    mask_by_columns(raw_value, F.col("lo"), F.col("hi")).alias("value"))


@job
def dedup_keep_last(spark: SparkSession, base: str) -> DataFrame:
    """One message per (device, arrival time[, channel]); the whole newest message wins, even if broken.

    Redeliveries count once (lowest seq) before the newest-per-time choice.
    """
    raw, devices, _ = _tables(spark, base)
    firsts = first_delivery(with_text(raw)).join(devices.select("device", "feed"), "device", "left")
    channel = F.when(F.col("feed") == "multichannel", variant_text(payload_object(F.col("objectJSON")).getItem("channel")))
    keyed = firsts.withColumn("channel", channel)
    newest = keyed.groupBy("device", "arrived_at", "channel").agg(
        F.max_by(F.struct("msg_id", "seq", "objectJSON"), "seq").alias("__w"))
    return newest.select("device", "arrived_at", "channel", "__w.msg_id", "__w.seq", "__w.objectJSON")


def readings_long(raw: DataFrame, devices: DataFrame, rules: DataFrame) -> DataFrame:
    """Masked readings of every document feed, long: ``device, feed, arrived_at, metric, agg, value``.

    One row per kept message and field that has a rule; multichannel messages
    give one row for their channel, signed.
    """
    msgs = decoded_messages(raw.join(devices.where(F.col("feed").isin(DOCUMENT_FEEDS)).select("device"), "device", "left_semi"))
    msgs = msgs.join(devices.select("device", "feed"), "device")
    is_multi = F.col("feed") == "multichannel"
    msgs = msgs.withColumn("__chan", F.when(is_multi, variant_text(F.col("m").getItem("channel"))))
    newest = msgs.groupBy("device", "feed", "arrived_at", "__chan").agg(F.max_by(F.col("m"), F.col("seq")).alias("m"))
    multi_reading = signed(text_number(variant_text(F.col("m").getItem("value"))), variant_text(F.col("m").getItem("sign")))
    entries = F.when(
        is_multi,
        F.array(F.struct(F.col("__chan").alias("key"), F.struct(multi_reading.alias("x")).alias("mv"), F.lit(None).cast("variant").alias("value"))),
    ).otherwise(F.transform(flat_entries(F.col("m")), lambda e: F.struct(
        e["key"].alias("key"), F.struct(F.lit(None).cast("double").alias("x")).alias("mv"), e["value"].alias("value"))))
    fields = newest.select("device", "feed", "arrived_at", F.explode(entries).alias("__e")).select(
        "device", "feed", "arrived_at", F.col("__e.key").alias("field"),
        F.coalesce(F.col("__e.mv.x"), variant_number(F.col("__e.value"))).alias("raw"))
    r = _document_rules(rules)
    j = fields.join(r, (fields["feed"] == r["feed"]) & (fields["field"] == r["raw_field"]))
    return j.select("device", fields["feed"], "arrived_at", "metric", "agg",
                    mask_by_columns(F.col("raw"), F.col("lo"), F.col("hi")).alias("value"))


@job
def hourly_long_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    """One long hourly table of cleaned readings for every document feed and metric, without filling."""
    raw, devices, rules = _tables(spark, base)
    long = readings_long(raw, devices, rules)
    out = long.groupBy("device", "feed", "metric", F.date_trunc("hour", "arrived_at").alias("timestamp")).agg(
        F.first("agg").alias("agg"), F.sum("value").alias("__sum"), F.avg("value").alias("__avg"),
        F.count("value").alias("n"))
    value = F.when(F.col("agg") == "sum", F.coalesce(F.col("__sum"), F.lit(0.0))).otherwise(F.col("__avg"))
    return out.select("device", "feed", "metric", "timestamp", value.alias("value"), "n")


@job
def device_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily landing and quality counts per device: messages, redeliveries, broken payloads, clashes, late landings."""
    raw = with_text(read_table(spark, base, "raw_messages")).withColumn("day", F.to_date("arrived_at"))
    per_seq = raw.groupBy("device", "day", "msg_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("arrived_at").alias("arrived_at"),
        F.first("landed_at").alias("landed_at"), F.first("objectJSON").alias("objectJSON"))
    per_msg = per_seq.groupBy("device", "day", "msg_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("seqs"),
        F.min_by(F.struct("arrived_at", "landed_at", "objectJSON"), "seq").alias("__first"))
    late = (F.unix_micros(F.col("__first.landed_at")) - F.unix_micros(F.col("__first.arrived_at"))) > F.lit(24 * 3600 * 1_000_000)
    per_msg = per_msg.select("device", "day", "msg_id", "rows", "seqs", F.col("__first.arrived_at").alias("arrived_at"),
                             F.col("__first.objectJSON").alias("__text"), late.alias("late"))
    per_msg = per_msg.withColumn("broken", rejection_reason("__text").isNotNull()).drop("__text")
    clashes = per_msg.groupBy("device", "day", "arrived_at").agg(F.count(F.lit(1)).alias("__k")).where("__k >= 2") \
        .groupBy("device", "day").agg(F.count(F.lit(1)).alias("clashes"))
    daily = per_msg.groupBy("device", "day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("messages"), F.sum("seqs").alias("__seqs"),
        F.count_if("broken").alias("broken"), F.count_if("late").alias("late"))
    out = daily.join(clashes, ["device", "day"], "left")
    return out.select(
        "device", "day", F.col("rows").cast("long").alias("rows"), F.col("messages").cast("long").alias("messages"),
        (F.col("rows") - F.col("__seqs")).cast("long").alias("repeats"),
        (F.col("__seqs") - F.col("messages")).cast("long").alias("redeliveries"),
        F.col("broken").cast("long").alias("broken"), F.coalesce(F.col("clashes"), F.lit(0)).cast("long").alias("clashes"),
        F.col("late").cast("long").alias("late"))


@job
def hourly_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of the 24 hours per device and day holding at least one usable message."""
    raw, devices, _ = _tables(spark, base)
    docs = devices.where(F.col("feed").isin(DOCUMENT_FEEDS)).select("device")
    usable = decoded_messages(raw.join(docs, "device", "left_semi")).select(
        "device", F.date_trunc("day", "arrived_at").alias("d"), F.date_trunc("hour", "arrived_at").alias("h"))
    per_day = usable.groupBy("device", "d").agg(F.count_distinct("h").alias("hours"))
    bounds = per_day.groupBy("device").agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = tick_grid(bounds, ["device"], "lo", "hi", 86400, "d")
    out = days.join(per_day, ["device", "d"], "left")
    hours = F.coalesce(F.col("hours"), F.lit(0)).cast("int")
    return out.select("device", F.to_date("d").alias("day"), hours.alias("hours"), (hours / F.lit(24.0)).alias("coverage"))


@job
def missed_by_lookback(spark: SparkSession, base: str, run_at: str = "00:05:00", zone: str = "Europe/Athens", lookback_hours: float = 24) -> DataFrame:
    """Messages a daily run with a fixed lookback never sees, because they landed after their window passed.

    Runs happen daily at the wall time ``run_at`` of ``zone`` and read landed messages with ``arrived_at > run - lookback``.
    A message is missed when the first run at or after its landing is ``lookback`` or more after its arrival. Hours are
    elapsed ones, so the run after the autumn clock change leaves an hour unread.
    """
    firsts = first_delivery(with_text(read_table(spark, base, "raw_messages")))
    landing_day = F.to_date(F.from_utc_timestamp("landed_at", zone))
    today, tomorrow = (F.to_utc_timestamp(F.concat_ws(" ", F.date_add(landing_day, d), F.lit(run_at)), zone) for d in (0, 1))
    first_run = F.when(F.col("landed_at") <= today, today).otherwise(tomorrow)
    lookback = F.lit(int(lookback_hours * 3600 * 1_000_000))
    missed = firsts.where(F.unix_micros(first_run) - F.unix_micros("arrived_at") >= lookback)
    delay = (F.unix_micros("landed_at") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0)
    return missed.select("msg_id", "device", "arrived_at", "landed_at", delay.alias("delay"))
