"""Rendering of reference SQL templates used to cross-check operators.

Templates name their time parameters as ``{as_of}`` (the instant), ``{start}``
(UTC midnight of the lookback's first day), ``{start_instant}`` (as_of minus
the lookback), ``{today}`` and ``{first_day}`` (dates).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from coldline.functions.times import as_of_date, midnight_days_before, to_utc


def ts_sql(value: datetime) -> str:
    return "TIMESTAMPTZ '" + to_utc(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"


def render_sql(template: str, as_of: datetime | str | None = None, days: int = 0,
               **extra: object) -> str:
    values: dict[str, object] = {"days": days, **extra}
    if as_of is not None:
        today = as_of_date(as_of)
        values.update(
            as_of=ts_sql(to_utc(as_of)),
            start=ts_sql(midnight_days_before(as_of, days)),
            start_instant=ts_sql(to_utc(as_of) - timedelta(days=days)),
            today=f"DATE '{today.isoformat()}'",
            first_day=f"DATE '{(today - timedelta(days=days)).isoformat()}'",
        )
    return template.format(**values)
