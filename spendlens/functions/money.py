"""Money arithmetic on exact decimals, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import col

COST = "line_item_unblended_cost"
MONEY_TYPE = "decimal(28,10)"
SUM_TYPE = "decimal(38,10)"


def cost_or_zero(c: str | Column = COST) -> Column:
    """Line-item cost with NULL read as 0."""
    return F.coalesce(col(c), F.lit(0).cast(MONEY_TYPE))


def sum_cost(c: str | Column = COST) -> Column:
    """Exact ``decimal(38,10)`` sum of costs, NULL as 0; 0 on no rows."""
    return F.coalesce(F.sum(cost_or_zero(c)), F.lit(0)).cast(SUM_TYPE)


def round_to(c: str | Column, places: int) -> Column:
    """Decimal rounded half away from zero to ``places``, typed ``decimal(38,places)``."""
    return F.round(col(c), places).cast(f"decimal(38,{places})")


def round_double(c: str | Column, places: int) -> Column:
    """Double rounded half away from zero (on its decimal value) to ``places``."""
    return F.round(col(c).cast("decimal(38,12)"), places).cast("double")


def row_cents(c: str | Column = COST) -> Column:
    """The row's cost in whole cents, rounded half away from zero (NULL as 0)."""
    return F.round(cost_or_zero(c) * 100, 0).cast("long")


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole as a double; 0 when ``whole`` is not positive."""
    whole = col(whole)
    return F.when(whole > 0, col(part).cast("double") * 100.0 / whole.cast("double")).otherwise(F.lit(0.0))
