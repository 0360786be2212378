"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Origin of the Unix epoch as a wall-clock timestamp without time zone.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column) -> Column:
    """Null becomes 0 (the ``fillna(0)`` of a shifted or differenced series)."""
    return F.coalesce(col(c), F.lit(0))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that counts, comparisons and ``coalesce`` see it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def canonical_symbol(c: str | Column = "symbol") -> Column:
    """``BASE-QUOTE`` spelling: surrounding white space trimmed, upper case, ``/`` read as ``-``."""
    return F.upper(F.regexp_replace(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""), "/", "-"))


def checked_price(c: str | Column = "close") -> Column:
    """The price itself; the job fails on one that is null, NaN, zero or negative."""
    c = col(c)
    good = c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0))
    return F.when(good, c).otherwise(F.raise_error(F.concat(
        F.lit("price must be a number above 0, got "), F.coalesce(c.cast("string"), F.lit("null")))).cast("double"))


def epoch_to_ts(c: str | Column = "epoch_s") -> Column:
    """Unix seconds (double) to a UTC wall-clock ``timestamp_ntz``, rounded to the microsecond.

    Built from an NTZ origin, so the result does not depend on the session time zone.
    """
    micros = F.round(col(c) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def ts_to_epoch(c: str | Column = "ts") -> Column:
    """``timestamp_ntz`` back to Unix seconds as a double (inverse of :func:`epoch_to_ts`)."""
    return ts_micros(c).cast("double") / F.lit(1_000_000.0)


def ts_micros(c: str | Column = "ts") -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz``, whatever the session time zone.

    Built from the wall-clock date and time of day, so no conversion through a zoned timestamp
    (which would shift rows by an hour across daylight-saving changes) takes place.
    """
    c = col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(c).cast("bigint") * F.lit(3600) + F.minute(c).cast("bigint") * F.lit(60)
    fraction = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + fraction


def to_ntz(value) -> Column:
    """A literal date or time (``'2024-03-10'``, ``'2024-03-10 12:00'``, ``datetime``) as NTZ."""
    return F.lit(value).cast("timestamp_ntz")


def is_date_only(value) -> bool:
    """True for a bare date: ``'2024-03-20'`` or a ``datetime.date`` that is not a datetime."""
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        return False
    if isinstance(value, _dt.date):
        return True
    return isinstance(value, str) and len(value.strip()) == 10


def within_tolerance(a: str | Column, b: str | Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """``|a - b| <= atol + rtol * |b|``, false when either side is NULL or NaN.

    Asymmetric in ``b`` like NumPy's ``allclose``; equal infinities agree.
    """
    a, b = col(a), col(b)
    finite_match = F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)
    both_inf = (a == b) & (F.abs(a) == F.lit(float("inf")))
    ok = F.when(a.isNull() | b.isNull() | F.isnan(a) | F.isnan(b), F.lit(False)).otherwise(finite_match | both_inf)
    return ok
