"""Estimated emissions by region and their levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import nonblank

VALUE = "total_lbm_emissions_value"


def carbon_by_region(carbon: DataFrame, account: str | None = None) -> DataFrame:
    """Emissions and distinct products per region (all periods); blank regions
    dropped; spellings equal after trimming are then added together."""
    rows = carbon
    if account:
        rows = rows.where((F.col("usage_account_id") == account) | (F.col("payer_account_id") == account))
    per_raw = (rows.where(nonblank("region_code").isNotNull())
               .groupBy("region_code")
               .agg(F.sum(F.coalesce(F.col(VALUE), F.lit(0.0))).alias("emissions"),
                    F.countDistinct("product_code").alias("products")))
    return (per_raw.groupBy(F.trim("region_code").alias("region"))
            .agg(F.sum("emissions").cast("double").alias("emissions"), F.sum("products").cast("long").alias("products")))


def carbon_by_region_chat(carbon: DataFrame) -> DataFrame:
    """Chat form: emissions per raw region code to two places, blank codes kept."""
    return (carbon.groupBy("region_code")
            .agg(F.round(F.sum(F.coalesce(F.col(VALUE), F.lit(0.0))).cast("decimal(38,12)"), 2).cast("double")
                 .alias("emissions")))


def carbon_levels(regions: DataFrame) -> DataFrame:
    """negligible below 1e-6; else by ratio to the largest region: low < 0.33,
    medium < 0.66, else high."""
    top = regions.agg(F.max("emissions").alias("_max"))
    out = regions.crossJoin(F.broadcast(top)).withColumn("ratio", F.try_divide(F.col("emissions"), F.col("_max")))
    level = (F.when(F.col("emissions") < 1e-6, F.lit("negligible")).when(F.col("ratio") < 0.33, F.lit("low"))
             .when(F.col("ratio") < 0.66, F.lit("medium")).otherwise(F.lit("high")))
    return out.select("region", "emissions", "ratio", level.alias("level"))
