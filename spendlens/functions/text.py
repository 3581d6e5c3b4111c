"""Text helpers: blanks, tails of ids and readable actor names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank(c: str | Column) -> Column:
    """The value trimmed of spaces, or NULL when that is empty."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return nonblank(c).isNull()


def after_last(c: str | Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole text when ``sep`` is absent."""
    return F.substring_index(col(c), sep, -1)


def arn_tail(c: str | Column) -> Column:
    """Text after the last '/', or after the last ':' when there is no '/'."""
    c = col(c)
    return F.when(F.instr(c, "/") > 0, after_last(c, "/")).otherwise(after_last(c, ":"))


def actor_name(username: str | Column, arn: str | Column) -> Column:
    """Trimmed non-blank username, else the actor ARN's tail; newlines become spaces."""
    name = F.coalesce(nonblank(username), arn_tail(arn))
    return F.regexp_replace(name, "\n", " ")


def contains_any(c: Column, needles: list[str]) -> Column:
    """True when the (already cased) text contains any needle; NULL text is False."""
    out = F.lit(False)
    for needle in needles:
        out = out | F.coalesce(c.contains(needle), F.lit(False))
    return out
