"""Reconciliation: every complete breakdown must add up to the scoped total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import labels, tags
from spendlens.functions.money import SUM_TYPE, sum_cost
from spendlens.operators.allocation import attributed_groups


def breakdown_reconciliation(u: DataFrame, fail: bool = True) -> DataFrame:
    """Per breakdown (service, region, account, ou, project): number of groups, the
    sum of its unrounded, unfiltered group sums, the scope total and the
    difference. With ``fail``, any non-zero difference fails the job when the
    result is computed.

    Service, region, account and OU are re-aggregated from one pre-aggregate
    at their common grain, so the line items are shuffled once for all four.
    """
    grain = (u.groupBy(labels.service_raw().alias("service_raw"), F.col("line_item_product_code").alias("code"),
                       F.col("product_location").alias("location"),
                       F.col("line_item_usage_account_id").alias("account"), tags.ou().alias("ou"))
             .agg(sum_cost().alias("cost")))

    def summed(name: str, keys: list) -> DataFrame:
        groups = grain.groupBy(*keys).agg(F.sum("cost").alias("cost"))
        return groups.agg(F.lit(name).alias("breakdown"), F.count(F.lit(1)).alias("groups"),
                          F.coalesce(F.sum("cost"), F.lit(0)).cast(SUM_TYPE).alias("breakdown_total"))

    parts = [summed("service", ["service_raw", "code", "location"]),
             summed("region", [labels.location_label("location").alias("region")]),
             summed("account", ["account"]), summed("ou", ["ou"])]
    projects = attributed_groups(u).groupBy("project").agg(F.sum("cost").alias("cost"))
    parts.append(projects.agg(F.lit("project").alias("breakdown"), F.count(F.lit(1)).alias("groups"),
                              F.coalesce(F.sum("cost"), F.lit(0)).cast(SUM_TYPE).alias("breakdown_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    scope = u.agg(sum_cost().alias("scope_total"))
    out = out.crossJoin(F.broadcast(scope)).withColumn(
        "difference", (F.col("breakdown_total") - F.col("scope_total")).cast(SUM_TYPE))
    if fail:
        # A filter, so that it also runs when only other columns are read.
        out = out.where(F.when(F.col("difference") != 0, F.raise_error(
            F.concat(F.lit("breakdown does not reconcile: "), F.col("breakdown"))).cast("boolean")).otherwise(True))
    return out.select("breakdown", F.col("groups").cast("long"), "breakdown_total", "scope_total", "difference")
