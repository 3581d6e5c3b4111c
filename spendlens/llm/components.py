"""Connected components of links between any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every row of ``links (a, b)``.

    Alternates two rewrites until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Links form
    a forest of stars after about log(n) rounds. Each round is written to the
    shared folder, so a lost executor repeats one round at most. Links of a
    node to itself are ignored; no links give no rows.
    """
    def distinct(df: DataFrame) -> DataFrame:
        return df.where("a <> b").distinct()

    links = materialize(spark, distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = distinct(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("s"))
        links = materialize(spark, distinct(smaller.select("s.a", "s.b")), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
