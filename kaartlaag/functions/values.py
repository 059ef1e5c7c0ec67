"""Validation and typing of delivered text values.

Sensor feeds deliver every value as text.  A value is used only when it is
well formed; anything else becomes NULL rather than failing the job, so a
single bad line never stops an import.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss.SSS' followed by a whole-hour UTC offset such as '+02'.
SENSOR_TS_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}\z"
SENSOR_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSX"
# 'yyyy-MM-ddTHH:mm:ssZ', in UTC.
UTC_TS_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sensor_timestamp(text: Column | str) -> Column:
    """Offset timestamp text to a TIMESTAMP instant; NULL unless well formed.

    The offset fixes the instant, so the result does not depend on the
    session time zone.
    """
    t = _c(text)
    return F.when(t.rlike(SENSOR_TS_PATTERN),
                  F.try_to_timestamp(t, F.lit(SENSOR_TS_FORMAT)))


def utc_timestamp(text: Column | str) -> Column:
    """Text such as ``2026-03-01T09:30:00Z`` to a TIMESTAMP instant; NULL unless well formed."""
    t = _c(text)
    return F.when(t.rlike(UTC_TS_PATTERN), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def decimal_value(text: Column | str) -> Column:
    """Plain decimal text to DOUBLE; '', 'NaN', 'n/a' and the like give NULL."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_missing(text: Column | str) -> Column:
    """NULL or empty text."""
    t = _c(text)
    return t.isNull() | (t == "")


def utc_hour(ts: Column | str) -> Column:
    """Truncate an instant to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_c(ts)) / 3600) * 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
