"""Generic list operations over aggregated tables: search, sort, rank and share,
and pagination. They run on breakdown results (one row per group), never on
raw line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import round_double
from spendlens.operators.inventory import merged_resources, search_rows
from spendlens.operators.numbering import number_rows
from spendlens.operators.spend import page_size, paginate

__all__ = ["search_rows", "sort_rows", "rank_and_share", "paginate", "page_size", "inventory_listing"]

# Sort keys a listing may use: cost (largest first), name (A-Z), created (newest first, missing last).
SORT_KEYS = {
    "cost": lambda c: F.col(c).desc_nulls_last(),
    "name": lambda c: F.col(c).asc_nulls_last(),
    "created": lambda c: F.col(c).desc_nulls_last(),
}


def sort_rows(df: DataFrame, by: str = "cost", column: str | None = None, k: int | None = None,
              tie_breaker: str | None = None) -> DataFrame:
    """Order rows by cost, name or creation time; optionally keep the first ``k``
    (planned as a top-k)."""
    if by not in SORT_KEYS:
        raise ValueError(f"unknown sort key: {by}")
    order: list[Column] = [SORT_KEYS[by](column or {"cost": "cost", "name": "name", "created": "created_at"}[by])]
    if tie_breaker:
        order.append(F.col(tie_breaker).asc_nulls_last())
    out = df.orderBy(*order)
    return out.limit(k) if k is not None else out


def rank_and_share(df: DataFrame, value: str, key: str, total: Column | None = None,
                   whole_percent: bool = False) -> DataFrame:
    """Rank rows by ``value`` (ties by ``key``) and add each row's percentage of
    ``total``, or of the list's own sum when no total is given; 0 when that
    total is not positive. Owners and projects round to a whole percent. Rows
    are numbered in parallel, so the list may be long."""
    ranked = number_rows(df, [F.col(value).desc(), F.col(key).asc()], "rank")
    if total is None:
        ranked = ranked.crossJoin(F.broadcast(ranked.agg(F.sum(value).alias("_whole"))))
        total = F.col("_whole")
    share = F.when(total > 0, F.col(value).cast("double") * 100.0 / total.cast("double")).otherwise(F.lit(0.0))
    if whole_percent:
        share = round_double(share, 0)
    return ranked.select(*df.columns, F.col("rank").cast("int").alias("rank"), share.alias("share_pct"))


SEARCHED = ["name", "owner", "created_by", "deleted_by"]


def inventory_listing(inv: DataFrame, term: str = "", status: str | None = None, region: str | None = None,
                      sort: str = "cost") -> DataFrame:
    """Merged resources whose name, owner, creator or deleter contains ``term``, numbered in ``sort`` order.

    ``inv`` holds inventory rows with ``deleted_by``. ``sort`` is cost (largest
    first), name (A to Z) or created (newest first, unknown last); equal rows
    follow their canonical id. The case of ``term`` does not matter, and an
    empty one finds everything.
    """
    if sort not in SORT_KEYS:
        raise ValueError(f"unknown sort key: {sort}")
    column = {"created": "created_at"}.get(sort, sort)
    found = search_rows(merged_resources(inv), term, SEARCHED, {"status": status, "region": region})
    listed = found.select("canonical_id", "name", "account_id", "region", "owner", "project", "status", "cost",
                          "created_at", "created_by", "deleted_at", "deleted_by")
    return number_rows(listed, [SORT_KEYS[sort](column), F.col("canonical_id").asc()]).select("position", *listed.columns)
