"""Report scope: the date range, the as-of date and an optional account.

Named ranges are relative to an explicit ``as_of`` date; operators never read
the clock. Both ends of a range are inclusive UTC calendar days.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass


def to_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Parse ``YYYY-MM-DD`` (or pass a date through); raise on anything else."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(f"invalid date: {value!r}")
    return dt.date.fromisoformat(value)


def _month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def resolve_range(name: str, as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """Turn a named range into inclusive ``(start, end)`` dates.

    ``month_to_date`` (default), ``today``, ``last_7_days``, ``days_N`` for N in
    7, 14, 30, 90 (``as_of - N`` to ``as_of``), ``YYYY-MM`` (that month),
    ``months_back_N`` (first of the month N months back to ``as_of``),
    ``last_month`` and ``year_to_date``. Anything else raises ``ValueError``.
    """
    day = to_date(as_of)
    name = name or "month_to_date"
    if name == "month_to_date":
        return _month_start(day), day
    if name == "today":
        return day, day
    if name == "last_7_days":
        return day - dt.timedelta(days=6), day
    if name == "year_to_date":
        return dt.date(day.year, 1, 1), day
    if name == "last_month":
        start = _add_months(_month_start(day), -1)
        return start, _month_start(day) - dt.timedelta(days=1)
    match = re.fullmatch(r"days_(7|14|30|90)", name)
    if match:
        return day - dt.timedelta(days=int(match.group(1))), day
    match = re.fullmatch(r"months_back_(\d{1,3})", name)
    if match:
        return _add_months(_month_start(day), -int(match.group(1))), day
    match = re.fullmatch(r"(\d{4})-(\d{2})", name)
    if match and 1 <= int(match.group(2)) <= 12:
        start = dt.date(int(match.group(1)), int(match.group(2)), 1)
        return start, _add_months(start, 1) - dt.timedelta(days=1)
    raise ValueError(f"invalid date range: {name!r}")


@dataclass(frozen=True)
class Scope:
    """Immutable report scope: inclusive ``[start, end]``, ``as_of`` and account."""

    start: dt.date
    end: dt.date
    as_of: dt.date
    account: str | None = None

    @classmethod
    def of(cls, start: str | dt.date, end: str | dt.date, as_of: str | dt.date | None = None,
           account: str | None = None) -> "Scope":
        start_d, end_d = to_date(start), to_date(end)
        if end_d < start_d:
            raise ValueError(f"range ends before it starts: {start_d} > {end_d}")
        return cls(start_d, end_d, to_date(as_of) if as_of is not None else end_d, account)

    @classmethod
    def named(cls, name: str, as_of: str | dt.date, account: str | None = None) -> "Scope":
        start, end = resolve_range(name, as_of)
        return cls(start, end, to_date(as_of), account)
