"""Column expressions shared by the jobs: time, geometry, rounding, ratios.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltaplan import config


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime | Column) -> Column:
    """A timestamp literal for an aware datetime (an instant); a column stays as it is."""
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def floor_slot(ts) -> Column:
    """Floor an instant to the 15-minute grid."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / config.SLOT_SECONDS)
                               * config.SLOT_SECONDS)


def add_minutes(ts, minutes) -> Column:
    return F.timestamp_seconds(F.unix_seconds(col(ts)) + col(minutes) * 60) \
        if not isinstance(minutes, int) else \
        F.timestamp_seconds(F.unix_seconds(col(ts)) + F.lit(minutes * 60))


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_seconds(F.unix_seconds(col(ts)) + col(seconds))


def to_local(ts, tz) -> Column:
    """Wall-clock time of an instant in a zone (a zone name or a zone column)."""
    return F.from_utc_timestamp(col(ts), tz if isinstance(tz, Column) else F.lit(tz))


def local_to_instant(local_ts, tz) -> Column:
    """Instant of a wall-clock time; an ambiguous time takes the earlier offset."""
    return F.to_utc_timestamp(col(local_ts), tz if isinstance(tz, Column) else F.lit(tz))


def exists_locally(local_ts, tz) -> Column:
    """False for wall-clock times skipped by a daylight-saving change."""
    back = to_local(local_to_instant(local_ts, tz), tz)
    return back == col(local_ts)


def weekday_lower(local_ts) -> Column:
    """Lower-case English weekday name of a wall-clock time."""
    return F.lower(F.date_format(col(local_ts), "EEEE"))


def weekday_title(local_ts) -> Column:
    return F.date_format(col(local_ts), "EEEE")


def minute_of_day(local_ts) -> Column:
    return F.hour(col(local_ts)) * 60 + F.minute(col(local_ts))


def weekday_number(day) -> Column:
    """0 for monday to 6 for sunday, from a weekday name in any case; NULL if unknown."""
    d = F.lower(col(day))
    names = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    expr = None
    for i, name in enumerate(names):
        expr = F.when(d == name, F.lit(i)) if expr is None else expr.when(d == name, F.lit(i))
    return expr


def parse_hhmm(text) -> Column:
    """'HH:MM' to minute of day (24:00 gives 1440); anything else gives NULL."""
    t = col(text)
    ok = t.rlike(r"^[0-9]{1,2}:[0-9]{2}$")
    hh = F.split(t, ":").getItem(0).try_cast("int")
    mm = F.split(t, ":").getItem(1).try_cast("int")
    return F.when(ok & (mm < 60), hh * 60 + mm)


def format_hhmm(minutes) -> Column:
    m = col(minutes)
    return F.format_string("%02d:%02d", (m / 60).cast("int"), m % 60)


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres (haversine on the planner's sphere)."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * config.EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def round_even(x, digits: int = 0) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy does."""
    scale = 10.0 ** digits
    return F.rint(col(x) * scale) / scale if digits else F.rint(col(x))


def safe_ratio(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.when(col(b) != 0, col(a) / col(b))


def fraction(pct) -> Column:
    """A share given either as a fraction or in percent (above 1) as a fraction."""
    return F.when(col(pct) > 1, col(pct) / 100.0).otherwise(col(pct))


def in_range_or(x, lo: float, hi: float, fallback: float) -> Column:
    """x when lo <= x <= hi, else the fallback (NULL included)."""
    return F.when(col(x).between(lo, hi), col(x)).otherwise(F.lit(fallback))


def retail_ore(price_per_mwh) -> Column:
    """Spot price per MWh to ore/kWh including VAT."""
    return col(price_per_mwh) / 10.0 * config.VAT_FACTOR
