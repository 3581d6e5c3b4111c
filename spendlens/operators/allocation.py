"""Allocation of spend to owners and projects, with project inference.

A row's project is its own ``user:Project`` tag, else the dominant project of
its resource (the tag carrying most of that resource's tagged cost), else
``<UNMAPPED>``. Project totals are computed from a per-(resource, tag)
pre-aggregate, so no line item is ever joined for them; only the row-level
``infer_projects`` output joins line items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import tags
from spendlens.functions.money import COST, SUM_TYPE, round_to, row_cents
from spendlens.functions.resources import owner_type, project_type, resource_key
from spendlens.functions.text import nonblank
from spendlens.operators.spend import first_rows

UNMAPPED = "<UNMAPPED>"


def cost_by_owner(u: DataFrame, limit: int | None = 500, with_resources: bool = True) -> DataFrame:
    """Spend per owner tag over positive-cost rows, costliest ``limit`` owners.

    First aggregates by (owner, raw resource id) so distinct counting and the
    resource list work on de-duplicated pairs spread over many tasks. When
    the export has no tag column at all, every row belongs to one owner,
    ``Unknown``, and resources are counted by their resource key. The
    ``resources`` list grows with an owner's resources; ``allocation_members``
    and ``owner_members`` are the unbounded-safe forms of that membership.
    """
    cost = F.col(COST)
    owner, rid = tags.owner(), F.col("line_item_resource_id")
    if "has_tags" in u.columns:
        untagged_export = ~F.col("has_tags")
        owner = F.when(untagged_export, F.lit("Unknown")).otherwise(owner)
        rid = F.when(untagged_export, resource_key()).otherwise(rid)
    pairs = (u.where(cost > 0).select(owner.alias("owner"), rid.alias("rid"), cost, row_cents().alias("cents"))
             .where(F.col("owner").isNotNull())
             .groupBy("owner", "rid").agg(F.sum(COST).alias("cost"), F.sum("cents").alias("cents")))
    aggs = [round_to(F.sum("cost"), 2).alias("total_cost"), F.sum("cents").cast("long").alias("total_cents"),
            F.count("rid").alias("resource_count")]
    if with_resources:
        aggs.append(F.array_sort(F.array_distinct(F.collect_list(nonblank("rid")))).alias("resources"))
    owners = pairs.groupBy("owner").agg(*aggs)
    return first_rows(owners.orderBy(F.col("total_cost").desc(), F.col("owner").asc()), limit)


def allocation_summary(alloc: DataFrame) -> DataFrame:
    """One row over an owner (or project) allocation: groups, total, resources, mean."""
    return alloc.agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("total_cost"), F.lit(0)).cast("decimal(38,2)").alias("total_cost"),
        F.coalesce(F.sum("resource_count"), F.lit(0)).cast("long").alias("total_resources"),
    ).withColumn("avg_cost", F.when(F.col("groups") > 0, F.col("total_cost").cast("double") / F.col("groups"))
                 .otherwise(F.lit(0.0)))


def _costed_rows(u: DataFrame) -> DataFrame:
    """Rows with a non-NULL cost, with their resource key and project tag."""
    return (u.where(F.col(COST).isNotNull())
            .select("identity_line_item_id", resource_key().alias("resource_key"), F.col(COST).alias("cost"),
                    tags.project().alias("tag")))


def _key_tag_totals(rows: DataFrame) -> DataFrame:
    """Per (resource_key, tag) with tag NULL for untagged rows: cost, cents, rows."""
    return (rows.groupBy("resource_key", "tag")
            .agg(F.sum("cost").cast(SUM_TYPE).alias("cost"),
                 F.sum(row_cents("cost")).cast("long").alias("cents"), F.count(F.lit(1)).alias("rows")))


def _dominant(totals: DataFrame) -> DataFrame:
    """Per resource_key the tag with the largest cost, then most rows, then smallest text."""
    w = Window.partitionBy("resource_key").orderBy(F.col("cost").desc(), F.col("rows").desc(), F.col("tag").asc())
    return (totals.where(F.col("tag").isNotNull()).withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").select("resource_key", F.col("tag").alias("project"),
                                     F.col("cost").alias("project_cost"), F.col("rows").alias("project_rows")))


def dominant_project(u: DataFrame) -> DataFrame:
    """For each resource with project-tagged spend, the project carrying most of its cost."""
    return _dominant(_key_tag_totals(_costed_rows(u)))


def attributed_groups(u: DataFrame) -> DataFrame:
    """(resource_key, project, source) groups with cost, cents and rows.

    The dominant tag comes from a window over each resource's tag totals, so
    billing is read once.
    """
    w = Window.partitionBy("resource_key").orderBy(F.col("tag").isNull(), F.col("cost").desc(), F.col("rows").desc(), "tag")
    return _attribute(_key_tag_totals(_costed_rows(u)).withColumn("_dom", F.first("tag").over(w))).select(
        "resource_key", "project", "source", "cost", "cents", "rows")


def _attribute(df: DataFrame) -> DataFrame:
    """Add ``project`` and ``source``: the own tag, else the resource's dominant one, else unmapped."""
    return df.withColumns({
        "project": F.coalesce("tag", "_dom", F.lit(UNMAPPED)),
        "source": F.when(F.col("tag").isNotNull(), "tag").when(F.col("_dom").isNotNull(), "inferred").otherwise("unmapped")})


def infer_projects(u: DataFrame) -> DataFrame:
    """Every usage row with non-NULL cost, with its project and how it was found.

    Adaptive execution splits a resource that holds many of the rows.
    """
    rows = _costed_rows(u)
    dom = _dominant(_key_tag_totals(rows)).select("resource_key", F.col("project").alias("_dom"))
    return _attribute(rows.join(dom, "resource_key", "left")).select(
        "identity_line_item_id", "resource_key", F.col("cost").cast("decimal(28,10)"), "project", "source")


def cost_by_project(u: DataFrame, limit: int | None = 500) -> DataFrame:
    """Spend per inferred project: total, cents, distinct resources and rows;
    ``<UNMAPPED>`` is shown as Others. The ``limit`` projects with most cents."""
    groups = attributed_groups(u)
    out = (groups.groupBy("project")
           .agg(F.sum("cost").cast(SUM_TYPE).alias("total_cost"), F.sum("cents").cast("long").alias("total_cents"),
                F.countDistinct("resource_key").alias("resource_count"), F.sum("rows").cast("long").alias("row_count")))
    out = out.withColumn("display_name", F.when(F.col("project") == UNMAPPED, F.lit("Others")).otherwise(F.col("project")))
    return (first_rows(out.orderBy(F.col("total_cents").desc(), F.col("project").asc()), limit)
            .select("project", "display_name", "total_cost", "total_cents", "resource_count", "row_count"))


def allocation_members(u: DataFrame) -> DataFrame:
    """One row per project and resource after inference, with a coarse type."""
    groups = attributed_groups(u).select("project", "resource_key").distinct()
    return groups.select("project", "resource_key", project_type("resource_key").alias("resource_type"))


def owner_members(u: DataFrame) -> DataFrame:
    """One row per owner and trimmed resource id charged (cost > 0) under that owner."""
    rows = (u.where(F.col(COST) > 0)
            .select(tags.owner().alias("owner"), nonblank("line_item_resource_id").alias("resource_id"))
            .where(F.col("owner").isNotNull() & F.col("resource_id").isNotNull()).distinct())
    return rows.select("owner", "resource_id", owner_type("resource_id").alias("resource_type"))
