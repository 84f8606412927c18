"""Time parsing, formatting and cutoffs.

All stored times are UTC wall-clock values without zone (``timestamp_ntz``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted form of landed times.
EXACT_TS = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
ISO_TS = r"\A[0-9-]{10}T[0-9:]{8}Z\z"
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
ENGLISH_TS = (r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
              r" [0-9]{2} [0-9:]{8} \+0000 [0-9]{4}\z")
LANDING_ZONE = "Asia/Bangkok"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_ts(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly into ``timestamp_ntz``.

    Any other form, an impossible date, empty or null gives null. No session
    time zone takes part.
    """
    s = _col(c)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"), F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"), F.substring(s, 18, 2).cast("decimal(16,6)"))
    return F.when(s.rlike(EXACT_TS), parsed)


def exact_form(c: Column | str) -> Column:
    """Rewrite the two other forms that crawlers land, ``2024-03-03T10:00:00Z``
    and ``Sun Mar 03 10:00:00 +0000 2024``, as ``yyyy-MM-dd HH:mm:ss``. Any
    other text stays as it is."""
    s = _col(c)
    month = F.lpad(((F.instr(F.lit(MONTHS), F.substring(s, 5, 3)) + 2) / 3).cast("int").cast("string"), 2, "0")
    return (F.when(s.rlike(ISO_TS), F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8)))
            .when(s.rlike(ENGLISH_TS), F.concat(F.substring(s, 27, 4), F.lit("-"), month, F.lit("-"),
                                                F.substring(s, 9, 2), F.lit(" "), F.substring(s, 12, 8)))
            .otherwise(s))


def format_ts(c: Column | str) -> Column:
    """Write a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def hour_bucket(c: Column | str, zone: str = LANDING_ZONE) -> Column:
    """UTC wall-clock time to its landing hour ``yyyyMMdd_HH`` in ``zone``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c).cast("timestamp_ntz"))
    return F.date_format(local, "yyyyMMdd_HH")


def ts_lit(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (wall-clock value; no session zone involved)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def cutoff_exact(now: dt.datetime | str, days: int) -> dt.datetime:
    """``now - days``, keeping the time of day."""
    return as_datetime(now) - dt.timedelta(days=days)


def cutoff_day(now: dt.datetime | str, days: int) -> dt.datetime:
    """Midnight starting the calendar day of ``now - days``."""
    d = (as_datetime(now) - dt.timedelta(days=days)).date()
    return dt.datetime(d.year, d.month, d.day)
