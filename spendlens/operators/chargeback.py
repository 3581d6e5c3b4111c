"""Share out what no project owns: spend without a project, and the emissions behind all spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import tags
from spendlens.functions.money import COST, SUM_TYPE
from spendlens.functions.resources import resource_key
from spendlens.operators.allocation import UNMAPPED, dominant_project

ACCOUNT = "line_item_usage_account_id"


def project_spend(u: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Exact spend per group of ``by`` and project, with projects inferred for untagged rows.

    Rows are added up per resource and tag before a resource's main project is
    looked up, so a resource with very many charges is a few rows in that join.
    Rows without a cost are left out.
    """
    sums = u.where(F.col(COST).isNotNull()).groupBy(
        *[c.alias(name) for name, c in by.items()], resource_key().alias("resource_key"), tags.project().alias("tag")).agg(F.sum(COST).cast(SUM_TYPE).alias("cost"))
    main = dominant_project(u).select("resource_key", F.col("project").alias("main"))
    return sums.join(main, "resource_key", "left").groupBy(*by, F.coalesce("tag", "main", F.lit(UNMAPPED)).alias("project")).agg(
        F.sum("cost").cast(SUM_TYPE).alias("cost"))


def chargeback_statement(u: DataFrame) -> DataFrame:
    """Each account's projects with their own spend and a fair part of the account's spend without a project.

    That pool is split in proportion to own spend above 0. Where no project has
    any, it stays in a row of its own, so an account's rows add up to its spend.
    """
    spend = project_spend(u, {"account_id": F.col(ACCOUNT)})
    unmapped = F.col("project") == UNMAPPED
    accounts = spend.groupBy("account_id").agg(
        F.sum(F.when(unmapped, F.col("cost"))).alias("pool"), F.sum(F.when(~unmapped & (F.col("cost") > 0), F.col("cost"))).alias("base"))
    rows = spend.alias("s").join(accounts.alias("a"), F.expr("s.account_id <=> a.account_id")).where(~unmapped | F.col("base").isNull())
    direct = F.when(unmapped, F.lit(0)).otherwise(F.col("cost")).cast(SUM_TYPE)
    pool = F.coalesce("pool", F.lit(0)).cast("double")
    shared = F.when(unmapped, pool).when(F.col("cost") > 0, pool * F.col("cost").cast("double") / F.col("base").cast("double")).otherwise(0.0)
    return rows.select("s.account_id", "project", direct.alias("direct_cost"), shared.alias("shared_cost")).withColumn(
        "total_cost", F.col("direct_cost").cast("double") + F.col("shared_cost"))


def carbon_by_project(carbon: DataFrame, u: DataFrame) -> DataFrame:
    """Monthly emissions of each project: every reported emission goes to the projects that paid for its account and product.

    It is split in proportion to their spend above 0 in that month. Emissions
    without such spend, or without an account or product, belong to no project.
    """
    keys = ["usage_period", "usage_account_id", "product_code"]
    emitted = carbon.groupBy(*keys).agg(F.sum(F.coalesce("total_lbm_emissions_value", F.lit(0.0))).alias("emitted"))
    paid = project_spend(u, {"usage_period": F.date_format("usage_date", "yyyy-MM"), "usage_account_id": F.col(ACCOUNT),
                             "product_code": F.col("line_item_product_code")}).where("cost > 0")
    whole = paid.groupBy(*keys).agg(F.sum("cost").alias("whole"))
    parts = emitted.join(whole, keys, "left").join(paid, keys, "left")
    part = F.when(F.col("whole").isNull(), F.col("emitted")).otherwise(F.col("emitted") * F.col("cost").cast("double") / F.col("whole").cast("double"))
    return parts.groupBy("usage_period", F.coalesce("project", F.lit(UNMAPPED)).alias("project")).agg(F.sum(part).alias("emissions"))
