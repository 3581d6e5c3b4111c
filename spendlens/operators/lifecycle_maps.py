"""Keep creation and deletion maps up to date as new audit events are delivered.

An updated pair of maps lies in a folder of its own together with the delivery
dates that went into it, so the next update reads only later deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.inventory import lifecycle_events, lifecycle_key

# Columns with the time, the actor and the address in each stored map.
STORED = {"create": ("first_create", "sample_creator_arn", "sample_creator_ip"),
          "delete": ("last_delete", "sample_deleter_arn", "sample_deleter_ip")}
TABLES = {"create": "creation_map", "delete": "deletion_map"}
COLUMNS = ["kind", "resource_key", "event_time", "actor_arn", "source_ip"]


def stored_events(cmap: DataFrame, dmap: DataFrame) -> DataFrame:
    """Rows of both maps as events; rows without a key or a time are left out."""
    frames = []
    for kind, rows in (("create", cmap), ("delete", dmap)):
        t, actor, ip = STORED[kind]
        frames.append(rows.select(F.lit(kind).alias("kind"), lifecycle_key().alias("resource_key"), F.col(t).alias("event_time"),
                                  F.col(actor).alias("actor_arn"), F.col(ip).alias("source_ip")))
    return frames[0].unionByName(frames[1]).where("trim(resource_key) <> '' and event_time is not null")


def merge_events(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The first creation and last deletion of each resource in both, and whether ``stored`` had another one or none.

    Among events of one time the smallest actor counts, then the smallest address.
    """
    micros = F.unix_micros("event_time")
    order = F.struct(F.when(F.col("kind") == "create", micros).otherwise(-micros).alias("o"), F.col("actor_arn").isNull().alias("a"), "actor_arn",
                     F.col("source_ip").isNull().alias("i"), "source_ip", "event_time")
    both = stored.select(*COLUMNS, F.lit(True).alias("old")).unionByName(new.select(*COLUMNS, F.lit(False).alias("old")))
    merged = both.groupBy("kind", "resource_key").agg(F.min(order).alias("e"), F.min(F.when(F.col("old"), order)).alias("s"))
    return merged.select("kind", "resource_key", "e.event_time", "e.actor_arn", "e.source_ip",
                         (~F.col("s.event_time").eqNullSafe(F.col("e.event_time"))).alias("changed"))


def _delivered() -> F.Column:
    return F.concat_ws("-", "year", "month", "day")


def pending_events(spark: SparkSession, audit: DataFrame, previous: str) -> DataFrame:
    """Audit rows of the delivery dates that the maps in ``previous`` do not hold yet.

    The condition names partition columns only, so a table partitioned by
    delivery date is not read elsewhere. There is one date per day, a short list.
    """
    applied = spark.read.parquet(f"{previous}/applied").collect()
    dates = [r.delivery_date for r in applied if r.delivery_date is not None]
    return audit.where((_delivered() >= applied[0].since) & ~_delivered().isin(dates))


def update_maps(spark: SparkSession, stored: DataFrame, audit: DataFrame, folder: str, since: str, previous: str | None = None) -> DataFrame:
    """Write ``stored`` with the events of ``audit`` merged in as two maps in ``folder``; return both with ``changed``.

    ``since`` is the first delivery date that ever counted as new, ``previous``
    the folder that ``stored`` came from, if any.
    """
    merge_events(stored, lifecycle_events(audit)).write.partitionBy("kind").parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    for kind, table in TABLES.items():
        merged.where(F.col("kind") == kind).select(*COLUMNS).write.parquet(f"{folder}/{table}")
    dates = audit.select(_delivered().alias("delivery_date")).distinct()
    if previous:
        dates = dates.union(spark.read.parquet(f"{previous}/applied").select("delivery_date")).distinct()
    # One row without a date keeps ``since`` when nothing was delivered.
    dates = dates.union(spark.createDataFrame([(None,)], "delivery_date string")).distinct()
    dates.withColumn("since", F.lit(since)).coalesce(1).write.parquet(f"{folder}/applied")
    return merged.select(*COLUMNS, "changed")


def read_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the maps that ``update_maps`` wrote to ``folder``."""
    return spark.read.parquet(*[f"{folder}/{table}" for table in TABLES.values()]).select(*COLUMNS)
