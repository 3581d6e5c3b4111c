"""Billing ingest: declared schema, conformed money, validation with a
quarantine, and a table partitioned by usage date.

Re-running replaces only the date partitions the run writes (dynamic
partition overwrite), so a restarted ingest never duplicates rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import ensure_utc
from spendlens.sources import schemas
from spendlens.sources.tables import billing_layouts, conform_billing

OUTPUT_COLUMNS = [
    "identity_line_item_id", "line_item_usage_start_date", "usage_date", "bill_billing_period_start_date",
    "bill_payer_account_id", "line_item_usage_account_id", "line_item_usage_account_name",
    "line_item_line_item_type", "line_item_product_code", "line_item_resource_id", "line_item_usage_type",
    "line_item_availability_zone", "line_item_unblended_cost", "bill_billing_entity", "product_location",
    "product_region_code", "product", "resource_tags", "cost_category", "has_tags",
]

# Largest magnitude that fits decimal(28,10).
MAX_COST = 1e18


def validate(raw: DataFrame) -> DataFrame:
    """Conform raw rows and add ``_reason``: NULL for valid rows, else why not."""
    given = F.col("line_item_unblended_cost") if "line_item_unblended_cost" in raw.columns else F.lit(None)
    df = conform_billing(raw.withColumns({"_given": given.isNotNull(), "_cost": given.try_cast("double")}), keep=["_given", "_cost"])
    cost = F.col("_cost")
    reason = (F.when(F.col("line_item_usage_start_date").isNull(), F.lit("missing usage start"))
              .when(F.col("line_item_usage_account_id").isNull(), F.lit("missing usage account"))
              .when(F.isnan(cost) | (F.abs(cost) == float("inf")), F.lit("cost not finite"))
              .when(F.abs(cost) >= MAX_COST, F.lit("cost out of range"))
              .when(F.col("_given") & F.col("line_item_unblended_cost").isNull(), F.lit("cost not a number")))
    return df.withColumn("_reason", reason).drop("_given", "_cost")


def ingest_billing(spark: SparkSession, source: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Read raw billing, write valid rows to ``table_path`` partitioned by
    ``usage_date`` and invalid rows with a reason to ``quarantine_path``;
    return the written table.

    Rows are rebalanced by ``usage_date`` before writing: one shuffle groups
    each day's rows, and adaptive execution splits a day that is too large
    (a hot day is spread over several tasks) and merges small ones, so each
    date partition gets a few well-sized files instead of one small file per
    input task. The files of ``source`` may differ in columns and column types.
    """
    layouts = [(validate(raw), Observation()) for raw in billing_layouts(spark, source)]
    watched = reduce(DataFrame.unionByName, [checked.observe(seen, F.count("_reason").alias("bad")) for checked, seen in layouts])
    good = watched.where(F.col("_reason").isNull()).select(*OUTPUT_COLUMNS)
    (good.hint("rebalance", "usage_date").sortWithinPartitions("usage_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_date").parquet(table_path))
    # Only files of layouts with rows to set aside are read again.
    found = [checked.where(F.col("_reason").isNotNull()) for checked, seen in layouts if seen.get["bad"]]
    bad = reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], watched.schema)
    bad.withColumnRenamed("_reason", "reason").write.mode("overwrite").parquet(quarantine_path)
    return read_ingested(spark, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """Read an ingested billing table with its declared column order and types."""
    ensure_utc(spark)
    schema = T.StructType([f for f in schemas.BILLING_RAW.fields if f.name != "line_item_unblended_cost"]
                          + [T.StructField("line_item_unblended_cost", schemas.MONEY, True),
                             T.StructField("has_tags", T.BooleanType(), True),
                             T.StructField("usage_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(table_path).select(*OUTPUT_COLUMNS)
