"""Scalar helpers: version ids, calendar arithmetic, run time and typed constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Interval units accepted by ``timestamp_add`` and the Spark unit each means.
# ``mm`` is month and ``mi`` is minute.
TIME_UNITS = {
    "yyyy": "YEAR",
    "year": "YEAR",
    "mm": "MONTH",
    "mon": "MONTH",
    "month": "MONTH",
    "dd": "DAY",
    "day": "DAY",
    "hh": "HOUR",
    "hour": "HOUR",
    "mi": "MINUTE",
    "ss": "SECOND",
}

VERSION_ID_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_id(*parts: Column | str) -> Column:
    """Lower-hex MD5 of the parts as text joined by ``|``, NULL read as empty.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` with the fraction only when it
    is non-zero; keep them ``timestamp_ntz`` so the session time zone never
    changes an id.  A NULL part and an empty string hash alike.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(VERSION_ID_SEPARATOR, *texts))


def timestamp_add(ts: Column | str, number: int = 1, interval: str = "hour") -> Column:
    """Shift a timestamp by ``number`` units; month and year steps clamp to month end."""
    try:
        unit = TIME_UNITS[interval.lower()]
    except KeyError:
        raise ValueError(f"unknown interval unit {interval!r}; use one of {sorted(TIME_UNITS)}") from None
    return F.timestamp_add(unit, F.lit(number), _col(ts))


def run_timestamp(run_ts: dt.datetime | None = None) -> dt.datetime:
    """The run time, read once and reused as a literal so every row agrees."""
    return run_ts if run_ts is not None else dt.datetime.now().replace(microsecond=0)


def constant(value) -> Column:
    """A literal; date-times become ``timestamp_ntz`` by their text, whatever zones the session and this process are in."""
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def typed_literal(value, dtype: DataType | str) -> Column:
    return constant(value).cast(dtype)


def numeric_type(dtype: str = "decimal", precision: int | None = None, scale: int | None = None) -> DataType | str:
    """Decimal type with its precision and scale, or the bare name when either is missing."""
    if precision is None or scale is None:
        return dtype
    return DecimalType(precision, scale)
