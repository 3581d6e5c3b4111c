"""Expressions over recommendation text fields: refresh times, savings numbers,
severity, category and the tag text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import col, contains_any

# Refresh times look like 'Tue Nov  4 13:02:11 UTC 2025' (runs of spaces allowed).
REFRESH_PATTERN = r"^[A-Za-z]{3}\s+([A-Za-z]{3})\s+(\d{1,2})\s+(\d{2}:\d{2}:\d{2})\s+UTC\s+(\d{4})$"


def refresh_time(c: str | Column = "last_refresh_timestamp") -> Column:
    """Parse the refresh text as a UTC timestamp; any other text or NULL gives NULL.

    The weekday is dropped before parsing (weekday patterns cannot be parsed).
    """
    c = col(c)
    parts = [F.regexp_extract(c, REFRESH_PATTERN, i) for i in (1, 2, 3, 4)]
    text = F.when(c.rlike(REFRESH_PATTERN), F.concat_ws(" ", *parts))
    return F.try_to_timestamp(text, F.lit("MMM d HH:mm:ss yyyy"))


def number(c: str | Column) -> Column:
    """Trimmed text read as an exact number; NULL when blank, invalid or non-finite."""
    return F.trim(col(c)).try_cast("decimal(38,10)")


def savings(fallback_on_blank: bool = False) -> Column:
    """After-discount savings text unless it is NULL or empty (or blank, when
    ``fallback_on_blank``), else the before-discount text; unreadable is 0."""
    after = F.col("estimated_monthly_savings_after_discount")
    before = F.col("estimated_monthly_savings_before_discount")
    missing = after.isNull() | ((F.trim(after) if fallback_on_blank else after) == "")
    chosen = F.when(missing, before).otherwise(after)
    return F.coalesce(number(chosen), F.lit(0)).cast("double")


def severity(c: str | Column = "implementation_effort") -> Column:
    """medium for Medium, high for High or VeryHigh (any case), else low."""
    low = F.lower(col(c))
    return (F.when(low == "medium", F.lit("medium")).when(low.isin("high", "veryhigh"), F.lit("high"))
            .otherwise(F.lit("low")))


COMPUTE_OPTIMIZER = "Compute Optimizer"
BILLING = "Billing & Cost Management"
OTHER = "Other"
CATEGORIES = [COMPUTE_OPTIMIZER, BILLING, OTHER]
# Category rules on lower-cased text, in order: (column, substrings, category).
CATEGORY_RULES = [
    ("recommendation_source", ["compute", "optimizer"], COMPUTE_OPTIMIZER),
    ("recommendation_source", ["billing", "cost", "management"], BILLING),
    ("action_type", ["ec2", "instance", "migrate", "graviton", "rightsizing", "compute"], COMPUTE_OPTIMIZER),
    ("action_type", ["ebs", "volume", "delete", "reserved", "purchase", "savings", "cost"], BILLING),
]


def category() -> Column:
    out = None
    for column, words, name in CATEGORY_RULES:
        cond = contains_any(F.lower(F.col(column)), words)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OTHER))


def nonempty(c: str | Column) -> Column:
    """The text, or NULL when it is empty."""
    return F.nullif(col(c), F.lit(""))


# Tag pairs start after a comma and spaces where 'key=' follows (key has no '=' or ',').
TAG_SPLIT = r",\s*(?=[^=,]+=)"
