"""Row filters: period, line types and account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.scope import Scope, resolve_range, to_date

# Line types that adjust charges rather than make them.
ADJUSTMENTS = ["Refund", "SppDiscount", "Tax", "Credit", "EdpDiscount"]
# The question-answering figures keep EdpDiscount.
CHAT_EXCLUDED = ["Refund", "SppDiscount", "Tax", "Credit"]
EXCLUDED_LISTS = {"adjustments": ADJUSTMENTS, "chat": CHAT_EXCLUDED}

USAGE_START = "line_item_usage_start_date"


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def filter_dates(df: DataFrame, start, end, ts_col: str = USAGE_START) -> DataFrame:
    """Rows whose UTC usage day lies in ``[start, end]``.

    Written as a half-open timestamp range on the raw column, so the bound
    reaches the Parquet scan as a pushed filter (and partition pruning when
    the table is partitioned by ``usage_date``).
    """
    lo = _utc_midnight(to_date(start))
    hi = _utc_midnight(to_date(end) + dt.timedelta(days=1))
    ts = F.col(ts_col)
    out = df.where((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    if "usage_date" in df.columns:
        out = out.where(F.col("usage_date").between(F.lit(to_date(start)), F.lit(to_date(end))))
    return out


def filter_period(df: DataFrame, range_name: str = "month_to_date", as_of=None) -> DataFrame:
    """Rows in a named range relative to ``as_of`` (see ``scope.resolve_range``)."""
    if as_of is None:
        raise ValueError("as_of is required")
    start, end = resolve_range(range_name, as_of)
    return filter_dates(df, start, end)


def filter_usage(df: DataFrame, excluded: str | list[str] = "adjustments") -> DataFrame:
    """Drop refund, discount, credit and tax lines, and lines of unknown type."""
    types = EXCLUDED_LISTS[excluded] if isinstance(excluded, str) else list(excluded)
    t = F.col("line_item_line_item_type")
    return df.where(t.isNotNull() & ~t.isin(types))


def filter_account(df: DataFrame, account: str | None, column: str = "line_item_usage_account_id") -> DataFrame:
    """Narrow to one account when given."""
    return df if not account else df.where(F.col(column) == F.lit(account))


def usage_rows(b: DataFrame, scope: Scope, excluded: str | list[str] = "adjustments",
               by_account: bool = True) -> DataFrame:
    """Billing rows of the scope's period and account with usage-like line types."""
    out = filter_usage(filter_dates(b, scope.start, scope.end), excluded)
    return filter_account(out, scope.account) if by_account else out
