"""Organization views from the cost category map: organizational units (OU)
and product categories. One parameterised implementation serves both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import tags
from spendlens.functions.money import round_to, share_pct, sum_cost
from spendlens.operators.spend import summarize_usage
from spendlens.session import materialize

DIMENSIONS = {"ou": tags.ou, "category": tags.category}


def _dim(name: str):
    if name not in DIMENSIONS:
        raise ValueError(f"unknown dimension: {name}")
    return DIMENSIONS[name]().alias(name)


def group_summary(u: DataFrame, dim: str) -> DataFrame:
    """Distinct usage accounts and spend per group; positive totals only."""
    return (u.groupBy(_dim(dim))
            .agg(F.countDistinct("line_item_usage_account_id").alias("account_count"), sum_cost().alias("_sum"))
            .where(F.col("_sum") > 0)
            .select(dim, "account_count", round_to("_sum", 2).alias("total_cost")))


def group_daily(u: DataFrame, dim: str) -> DataFrame:
    """Spend per day and group; zero and negative sums stay."""
    return u.groupBy("usage_date", _dim(dim)).agg(round_to(sum_cost(), 2).alias("cost"))


def group_accounts(u: DataFrame, dim: str = "ou") -> DataFrame:
    """Spend per group and account, named by the largest name (else the id); positive only."""
    return (u.groupBy(_dim(dim), F.col("line_item_usage_account_id").alias("account_id"))
            .agg(F.max("line_item_usage_account_name").alias("_name"), sum_cost().alias("_sum"))
            .where(F.col("_sum") > 0)
            .select(dim, "account_id", F.coalesce("_name", "account_id").alias("account_name"),
                    round_to("_sum", 2).alias("cost")))


def _by_product(u: DataFrame, dim: str) -> DataFrame:
    return (u.groupBy(_dim(dim), F.col("line_item_product_code").alias("product_code"))
            .agg(F.max(F.try_element_at("product", F.lit("product_name"))).alias("_name"), sum_cost().alias("_sum"))
            .withColumn("service_name", F.coalesce("_name", "product_code", F.lit("Unknown"))))


def group_services(u: DataFrame, dim: str = "category") -> DataFrame:
    """Spend per group and product code with a display name; positive only."""
    return (_by_product(u, dim).where(F.col("_sum") > 0)
            .select(dim, "product_code", "service_name", round_to("_sum", 2).alias("cost")))


def top_service_per_group(u: DataFrame, dim: str) -> DataFrame:
    """The costliest product code of each group (ties: smallest code, NULL last)."""
    w = Window.partitionBy(dim).orderBy(F.col("_sum").desc(), F.col("product_code").asc_nulls_last())
    return (_by_product(u, dim).withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(dim, "product_code", "service_name", round_to("_sum", 2).alias("cost")))


def drilldown(summary: DataFrame, top: DataFrame, details: DataFrame, dim: str,
              detail_cols: list[str], prefix: str, detail_prefix: str) -> DataFrame:
    """Join a group summary, its top service and its detail rows into one view.

    Shares use the 2-place totals: the group's share of all listed groups and
    each detail row's share of its group.
    """
    stats = summary.agg(F.sum("total_cost").alias("_all"),
                        F.count(F.when(F.col(dim) != "Uncategorized", 1)).alias(f"{prefix}_count"))
    groups = (summary.select(dim, F.col("total_cost").alias(f"{prefix}_cost"))
              .crossJoin(F.broadcast(stats))
              .join(top.select(dim, F.col("service_name").alias("top_service")), dim, "left"))
    out = details.join(groups, dim, "inner")
    return out.select(
        dim, f"{prefix}_cost", share_pct(f"{prefix}_cost", "_all").alias(f"{prefix}_share"),
        F.coalesce("top_service", F.lit("N/A")).alias("top_service"), *detail_cols,
        F.col("cost").alias(f"{detail_prefix}_cost"),
        share_pct("cost", f"{prefix}_cost").alias(f"{detail_prefix}_share"),
        F.col(f"{prefix}_count").cast("long"))


def _summarized(u: DataFrame) -> DataFrame:
    """The view's parts all read the same small summary, so line items are read once."""
    return materialize(u.sparkSession, summarize_usage(u), "usage_summary")


def ou_drilldown(u: DataFrame) -> DataFrame:
    u = _summarized(u)
    return drilldown(group_summary(u, "ou"), top_service_per_group(u, "ou"), group_accounts(u, "ou"),
                     "ou", ["account_id", "account_name"], "ou", "account")


def category_drilldown(u: DataFrame) -> DataFrame:
    u = _summarized(u)
    return drilldown(group_summary(u, "category"), top_service_per_group(u, "category"),
                     group_services(u, "category"), "category", ["product_code", "service_name"],
                     "category", "service")
