"""Wall clocks to instants.

A local wall time in a zone with daylight saving can be ambiguous (the
repeated autumn hour) or nonexistent (the skipped spring hour). Spark maps an
ambiguous time to the earlier instant; these helpers detect ambiguity by a
round trip one hour later and let the caller choose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1))


def local_to_utc(local: Column, zone: str) -> Column:
    """The earlier instant for a local wall time (a plain timestamp read as wall clock)."""
    return F.to_utc_timestamp(local, zone)


def is_ambiguous(local: Column, zone: str) -> Column:
    """True when the wall time occurs twice in ``zone`` (the clock fell back over it)."""
    later = local_to_utc(local, zone) + one_hour()
    return F.from_utc_timestamp(later, zone) == local


def local_to_utc_later(local: Column, zone: str) -> Column:
    """The later instant for an ambiguous wall time, the only one otherwise."""
    early = local_to_utc(local, zone)
    return F.when(is_ambiguous(local, zone), early + one_hour()).otherwise(early)
