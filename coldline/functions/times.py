"""Time helpers: an explicit ``as_of`` instant replaces "now" everywhere.

All calendar arithmetic is done in UTC on epoch values, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def to_utc(as_of: datetime | str) -> datetime:
    """Parse ``as_of`` (ISO text or datetime); naive values are taken as UTC."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_date(as_of: datetime | str) -> date:
    return to_utc(as_of).date()


def ts_lit(value: datetime | str) -> Column:
    return F.lit(to_utc(value))


def midnight_days_before(as_of: datetime | str, days: int) -> datetime:
    """UTC midnight of (date of as_of minus ``days``)."""
    d = as_of_date(as_of) - timedelta(days=days)
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def epoch_micros(value: datetime | str) -> int:
    delta = to_utc(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def in_lookback(ts: Column, as_of: datetime | str, days: int, edge: str = "midnight") -> Column:
    """Lookback predicate bounded by ``as_of`` on both sides.

    ``edge='midnight'`` starts at UTC midnight of (date of as_of - days);
    ``edge='instant'`` starts at exactly as_of - days.
    """
    if edge == "midnight":
        start = midnight_days_before(as_of, days)
    elif edge == "instant":
        start = to_utc(as_of) - timedelta(days=days)
    else:
        raise ValueError(f"edge must be 'midnight' or 'instant', not {edge!r}")
    return (ts >= F.lit(start)) & (ts <= ts_lit(as_of))


def date_in_last_days(d: Column, as_of: datetime | str, days: int) -> Column:
    """DATE column between (date of as_of - days) and date of as_of, inclusive."""
    today = as_of_date(as_of)
    return (d >= F.lit(today - timedelta(days=days))) & (d <= F.lit(today))


def whole_days_until(d: Column, as_of: datetime | str) -> Column:
    """Days from as_of to UTC midnight of date ``d``, truncated toward zero.

    A use-by of tomorrow seen at noon today gives 0. Exact integer arithmetic
    on epoch microseconds.
    """
    micros = F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(epoch_micros(as_of))
    return trunc_div(micros, MICROS_PER_DAY).cast("int")


def trunc_div(numerator: Column, denominator: int) -> Column:
    """Exact integer division of a BIGINT by a positive constant, toward zero."""
    rem = F.pmod(numerator, F.lit(denominator))
    floor_q = ((numerator - rem) / F.lit(denominator)).cast("long")
    return F.when((numerator < 0) & (rem != 0), floor_q + 1).otherwise(floor_q)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Exact integer division of a BIGINT by a positive constant, toward -inf."""
    return ((numerator - F.pmod(numerator, F.lit(denominator))) / F.lit(denominator)).cast("long")


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant in UTC."""
    return floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))
