"""Resource inventory from billing, creation and deletion maps and the audit log.

Lookups are always reduced to one row per lowered key before joining, so a
repeated map row never multiplies inventory rows. "Matches the short id or
the full ARN" is planned as an equi-join on an exploded key column rather
than an OR condition, which Spark would run as a nested loop. The best map
row per key is picked with ``min(struct(...))``, a hash aggregate with
partial aggregation, instead of a sorting window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions import labels, tags
from spendlens.functions.money import SUM_TYPE, round_to, sum_cost
from spendlens.functions.resources import canonical_id, inventory_type
from spendlens.functions.text import actor_name, arn_tail, contains_any, nonblank
from spendlens.operators.filters import filter_dates
from spendlens.scope import to_date

# Event-name substrings (lower-cased) that mark creation and deletion events.
CREATE_WORDS = ["create", "launch", "run", "start"]
CREATOR_WORDS = ["create"]
DELETE_WORDS = ["delete", "terminate", "remove"]
DELETER_WORDS = ["delete", "terminate"]


def _service_match(code: Column, service: str) -> Column:
    alias = F.try_element_at(labels.literal_map(labels.INVENTORY_ALIASES), code)
    return (code == F.lit(service)) | (F.lower(alias) == F.lit(service.lower()))


def resource_costs(b: DataFrame, service: str, start, end) -> DataFrame:
    """Per (account, raw resource id, product code, raw location) of one service,
    over all line types: cost, raw owner and project tags, usage types and the
    first and last day seen."""
    code = F.col("line_item_product_code")
    rows = (filter_dates(b, start, end)
            .where(nonblank("line_item_resource_id").isNotNull() & _service_match(code, service)))
    return (rows.groupBy(F.col("line_item_usage_account_id").alias("account_id"),
                         F.col("line_item_resource_id").alias("resource_id"),
                         code.alias("product_code"), F.col("product_location").alias("location"))
            .agg(sum_cost().alias("cost"), F.max(tags.tag("user:Owner")).alias("owner_tag"),
                 F.max(tags.tag("user:Project")).alias("project_tag"),
                 F.array_join(F.array_sort(F.collect_set(F.coalesce("line_item_usage_type", F.lit("Unknown")))), ", ")
                 .alias("usage_types"),
                 F.min("usage_date").alias("first_seen"), F.max("usage_date").alias("last_seen")))


def _keyed(df: DataFrame, columns: list[str], trim: bool = True) -> DataFrame:
    """Explode the lowered (optionally trimmed) id columns into one ``_key`` per row."""
    keys = [F.lower(F.trim(F.col(c)) if trim else F.col(c)) for c in columns]
    return (df.withColumn("_key", F.explode(F.array_distinct(F.array(*keys))))
            .where(F.col("_key").isNotNull() & (F.col("_key") != "")))


def _nulls_last(c: Column) -> Column:
    return c.isNull()


MATCH_COLUMNS = {"either": ["resource_short", "resource_arn"], "short": ["resource_short"]}


def best_creation(cmap: DataFrame, trim: bool = True, match: str = "either") -> DataFrame:
    """Per lowered key: the earliest creation (NULL last; ties by smallest creator ARN).

    ``match="either"`` keys map rows by short id and by full ARN; ``"short"``
    by the short id only.
    """
    pick = F.min(F.struct(
        _nulls_last(F.col("first_create")).alias("n1"), F.col("first_create").alias("t"),
        _nulls_last(F.col("sample_creator_arn")).alias("n2"), F.col("sample_creator_arn").alias("arn"),
        F.col("sample_creator_username").alias("user"), F.col("sample_creator_ip").alias("ip")))
    best = _keyed(cmap, MATCH_COLUMNS[match], trim).groupBy("_key").agg(pick.alias("_b"))
    return best.select("_key", F.col("_b.t").alias("created_at"),
                       actor_name("_b.user", "_b.arn").alias("created_by"),
                       F.col("_b.arn").alias("creator_arn"), F.col("_b.ip").alias("created_ip"))


def best_deletion(dmap: DataFrame, match: str = "either") -> DataFrame:
    """Per lowered key: the latest deletion (NULL last; ties by smallest deleter ARN)."""
    pick = F.min(F.struct(
        _nulls_last(F.col("last_delete")).alias("n1"), (-F.unix_micros("last_delete")).alias("t_desc"),
        F.col("last_delete").alias("t"),
        _nulls_last(F.col("sample_deleter_arn")).alias("n2"), F.col("sample_deleter_arn").alias("arn"),
        F.col("sample_deleter_username").alias("user"), F.col("sample_deleter_ip").alias("ip")))
    best = _keyed(dmap, MATCH_COLUMNS[match]).groupBy("_key").agg(pick.alias("_b"))
    return best.select("_key", F.col("_b.t").alias("deleted_at"),
                       actor_name("_b.user", "_b.arn").alias("deleted_by"), F.col("_b.ip").alias("deleted_ip"))


def _with_key(res: DataFrame, id_col: str = "resource_id") -> DataFrame:
    return res.withColumn("_key", F.lower(F.trim(F.col(id_col))))


KEY_COLUMNS = ["account_id", "resource_id", "product_code", "location"]


def attach_creation(res: DataFrame, cmap: DataFrame, match: str = "either") -> DataFrame:
    """Add creation time, creator and address to each resource row (one row out per row in)."""
    out = _with_key(res).join(best_creation(cmap, match=match), "_key", "left")
    return out.select(*KEY_COLUMNS, "created_at", "created_by", "created_ip")


def attach_deletion(res: DataFrame, dmap: DataFrame, match: str = "either") -> DataFrame:
    """Add deletion time, deleter and address to each resource row (one row out per row in)."""
    out = _with_key(res).join(best_deletion(dmap, match=match), "_key", "left")
    return out.select(*KEY_COLUMNS, "deleted_at", "deleted_by", "deleted_ip")


def billed_ids(b: DataFrame, start, end) -> DataFrame:
    """Distinct trimmed non-blank resource ids billed in ``[start, end]``."""
    rid = nonblank("line_item_resource_id")
    return filter_dates(b, start, end).select(rid.alias("resource_id")).where(F.col("resource_id").isNotNull()).distinct()


def _partition_date(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows whose year/month/day partition strings lie in ``[as_of - days, as_of]``.

    The coarse (year, month) predicate is pushable and prunes partitions of a
    table partitioned by those columns; the exact day bound follows.
    """
    end = to_date(as_of)
    start = end - dt.timedelta(days=days)
    months, cur = set(), start.replace(day=1)
    while cur <= end:
        months.add((f"{cur.year:04d}", f"{cur.month:02d}"))
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    coarse = None
    for year, month in sorted(months):
        cond = (F.col("year") == year) & (F.col("month") == month)
        coarse = cond if coarse is None else coarse | cond
    ymd = F.concat_ws("-", "year", "month", "day")
    return df.where(coarse).where((ymd >= F.lit(start.isoformat())) & (ymd <= F.lit(end.isoformat())))


def _event_name_has(words: list[str]) -> Column:
    return contains_any(F.lower(F.col("eventname")), words)


def _audit_by_key(audit: DataFrame, as_of, first: bool) -> DataFrame:
    """Per lowered key, the first creation-like (or last deletion-like) event facts."""
    events = _keyed(_partition_date(audit, as_of), ["resource_arn", "resource_short"], trim=False)
    t = F.col("eventtime_parsed")
    actor = F.col("useridentity_arn")
    if first:
        when_t = F.min(F.when(_event_name_has(CREATE_WORDS), t)).alias("event_time")
        order = t
        actor_words = CREATOR_WORDS
    else:
        when_t = F.max(F.when(_event_name_has(DELETE_WORDS), t)).alias("event_time")
        order = -F.unix_micros(t)
        actor_words = DELETER_WORDS
    pick = F.min(F.when(_event_name_has(actor_words), F.struct(
        t.isNull().alias("n1"), order.alias("o"), actor.isNull().alias("n2"), actor.alias("arn"),
        F.col("sourceipaddress").alias("ip"))))
    return (events.groupBy("_key").agg(when_t, pick.alias("_a"))
            .select("_key", "event_time", F.col("_a.arn").alias("actor_arn"), F.col("_a.ip").alias("actor_ip")))


def audit_first_create(ids: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """First creation-like event of each requested id within ``[as_of-30, as_of]``."""
    per_key = _audit_by_key(audit, as_of, first=True)
    return (ids.withColumn("_key", F.lower("resource_id")).join(per_key, "_key", "inner")
            .select("resource_id", F.col("event_time").alias("first_create"),
                    F.col("actor_arn").alias("creator_arn"), F.col("actor_ip").alias("creator_ip")))


def audit_last_delete(ids: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Last deletion-like event of each requested id within ``[as_of-30, as_of]``."""
    per_key = _audit_by_key(audit, as_of, first=False)
    return (ids.withColumn("_key", F.lower("resource_id")).join(per_key, "_key", "inner")
            .select("resource_id", F.col("event_time").alias("last_delete"),
                    F.col("actor_arn").alias("deleter_arn"), F.col("actor_ip").alias("deleter_ip")))


def lifecycle_with_fallback(ids: DataFrame, cmap: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Creation facts per id from the creation map, falling back to the audit log
    for the ids the map misses (map rows filed within the same period)."""
    best = best_creation(_partition_date(cmap, as_of), trim=False)
    keyed = ids.withColumn("_key", F.lower("resource_id"))
    hits = keyed.join(best, "_key", "inner").select(
        "resource_id", "created_at", "creator_arn", F.col("created_ip").alias("creator_ip"), F.lit("map").alias("source"))
    misses = keyed.join(best, "_key", "left_anti").drop("_key")
    fallback = audit_first_create(misses, audit, as_of).select(
        "resource_id", F.col("first_create").alias("created_at"), "creator_arn", "creator_ip",
        F.lit("audit").alias("source"))
    return hits.unionByName(fallback)


def deletion_with_fallback(ids: DataFrame, dmap: DataFrame, audit: DataFrame, as_of) -> DataFrame:
    """Deletion facts per id from the deletion map, falling back to the audit log
    for the ids the map misses (map rows filed within the same period)."""
    best = best_deletion_untrimmed(_partition_date(dmap, as_of))
    keyed = ids.withColumn("_key", F.lower("resource_id"))
    hits = keyed.join(best, "_key", "inner").select(
        "resource_id", "deleted_at", "deleter_arn", F.col("deleted_ip").alias("deleter_ip"), F.lit("map").alias("source"))
    misses = keyed.join(best, "_key", "left_anti").drop("_key")
    fallback = audit_last_delete(misses, audit, as_of).select(
        "resource_id", F.col("last_delete").alias("deleted_at"), "deleter_arn", "deleter_ip",
        F.lit("audit").alias("source"))
    return hits.unionByName(fallback)


def best_deletion_untrimmed(dmap: DataFrame) -> DataFrame:
    """Per lowered (untrimmed) key: the latest deletion with its deleter ARN and address."""
    pick = F.min(F.struct(
        F.col("last_delete").isNull().alias("n1"), (-F.unix_micros("last_delete")).alias("t_desc"),
        F.col("last_delete").alias("t"), F.col("sample_deleter_arn").isNull().alias("n2"),
        F.col("sample_deleter_arn").alias("arn"), F.col("sample_deleter_username").alias("user"),
        F.col("sample_deleter_ip").alias("ip")))
    best = _keyed(dmap, MATCH_COLUMNS["either"], trim=False).groupBy("_key").agg(pick.alias("_b"))
    return best.select("_key", F.col("_b.t").alias("deleted_at"), F.col("_b.arn").alias("deleter_arn"),
                       F.col("_b.ip").alias("deleted_ip"))


def who_created(ids: DataFrame, cmap: DataFrame) -> DataFrame:
    """Creation-map rows whose short id equals a requested id exactly."""
    matched = cmap.join(ids.withColumnRenamed("resource_id", "resource_short"), "resource_short", "left_semi")
    return matched.select("resource_short", "first_create", F.col("sample_creator_arn").alias("actor_arn"),
                          F.col("sample_creator_username").alias("actor_name"),
                          F.col("sample_creator_ip").alias("source_ip"))


def normalize_lifecycle(cmap: DataFrame, dmap: DataFrame) -> DataFrame:
    """Creation and deletion map rows in one shape with a readable actor."""
    def shape(df: DataFrame, kind: str, t: str, arn: str, user: str, ip: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), nonblank("resource_short").alias("resource_short"),
                         nonblank("resource_arn").alias("resource_arn"), F.col(t).alias("event_time"),
                         actor_name(user, arn).alias("actor"), F.col(arn).alias("actor_arn"), F.col(ip).alias("ip"))
    return (shape(cmap, "create", "first_create", "sample_creator_arn", "sample_creator_username", "sample_creator_ip")
            .unionByName(shape(dmap, "delete", "last_delete", "sample_deleter_arn", "sample_deleter_username",
                               "sample_deleter_ip")))


def inventory_with_deleter(b: DataFrame, cmap: DataFrame, dmap: DataFrame, service: str,
                           start, end, as_of) -> DataFrame:
    """Every billed resource of one service with cost, days seen, creator,
    deletion and deleter, owner, project and lifecycle status."""
    res = _with_key(resource_costs(b, service, start, end))
    stale = F.lit(to_date(as_of) - dt.timedelta(days=1))
    out = (res.join(best_creation(cmap), "_key", "left").join(best_deletion(dmap), "_key", "left"))
    status = (F.when(F.col("deleted_at").isNotNull(), F.lit("terminated"))
              .when(F.col("last_seen") < stale, F.lit("likely_terminated")).otherwise(F.lit("running")))
    return out.select(
        "account_id", "resource_id", "product_code", F.coalesce("location", F.lit("unknown")).alias("region"),
        "cost", "usage_types", "first_seen", "last_seen", "created_at", "created_by", "deleted_at", "deleted_by",
        status.alias("status"), F.coalesce("owner_tag", "created_by", F.lit("Unknown")).alias("owner"),
        F.coalesce("project_tag", F.lit("Unassigned")).alias("project"))


def service_resource_inventory(b: DataFrame, cmap: DataFrame, dmap: DataFrame, service: str,
                               start, end, as_of) -> DataFrame:
    """Every billed resource of one service with cost, days seen, creator,
    deletion, owner, project and lifecycle status."""
    return inventory_with_deleter(b, cmap, dmap, service, start, end, as_of).drop("deleted_by")


# What a merged resource takes from its costliest member, where the inventory has it.
LEAD_COLUMNS = ["owner", "project", "first_seen", "created_at", "created_by", "deleted_at", "deleted_by"]


def merged_resources(inv: DataFrame) -> DataFrame:
    """One row per canonical id: costs add, the costliest member (ties: smallest
    id, account, region) gives the name and other attributes, and status takes
    the most final lifecycle state."""
    attributes = [c for c in LEAD_COLUMNS if c in inv.columns]
    lead = F.min(F.struct((-F.col("cost")).alias("c"), F.col("resource_id").alias("name"), "account_id", "region", *attributes))
    rank = F.max(F.when(F.col("status") == "terminated", 2).when(F.col("status") == "likely_terminated", 1)
                 .otherwise(0))
    out = (inv.groupBy(canonical_id("resource_id").alias("canonical_id"))
           .agg(round_to(F.sum("cost"), 6).alias("cost"), lead.alias("_l"), rank.alias("_s"),
                F.count(F.lit(1)).alias("member_count"), F.max("last_seen").alias("last_seen")))
    status = (F.when(F.col("_s") == 2, F.lit("terminated")).when(F.col("_s") == 1, F.lit("likely_terminated"))
              .otherwise(F.lit("Active")))
    return out.select("canonical_id", "cost", status.alias("status"), "last_seen", "member_count",
                      *[f"_l.{c}" for c in ("name", "account_id", "region", *attributes)])


def resource_inventory_merge(inv: DataFrame) -> DataFrame:
    """The merged inventory as reports show it."""
    return merged_resources(inv).select("canonical_id", "account_id", "region", "cost", "status", "owner", "project",
                                        "first_seen", "last_seen", "member_count")


def search_rows(df: DataFrame, term: str, columns: list[str], equals: dict[str, str] | None = None) -> DataFrame:
    """Case-insensitive literal substring search over ``columns``, plus exact filters."""
    out = df
    if term:
        needle = F.lit(term.lower())
        cond = F.lit(False)
        for c in columns:
            cond = cond | F.coalesce(F.instr(F.lower(F.col(c)), needle) > 0, F.lit(False))
        out = out.where(cond)
    for c, v in (equals or {}).items():
        if v is not None:
            out = out.where(F.col(c) == F.lit(v))
    return out


def search_inventory(merged: DataFrame, term: str = "", status: str | None = None,
                     region: str | None = None) -> DataFrame:
    out = search_rows(merged, term, ["canonical_id", "owner"], {"status": status, "region": region})
    return out.select("canonical_id", "account_id", "region", "cost", "status", "owner", "project")


def inventory_summary(merged: DataFrame, service_cost: DataFrame | None = None) -> DataFrame:
    """One row: resources, active count and whole percentage, likely-terminated and
    terminated counts, regions, types, total cost and cost per resource."""
    out = merged.agg(
        F.count(F.lit(1)).alias("resources"),
        F.count(F.when(F.col("status") == "Active", 1)).alias("active"),
        F.count(F.when(F.col("status") == "likely_terminated", 1)).alias("likely_terminated"),
        F.count(F.when(F.col("status") == "terminated", 1)).alias("terminated"),
        F.countDistinct("region").alias("regions"),
        F.countDistinct(inventory_type("canonical_id", F.lit("Other"))).alias("types"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,6)").alias("inventory_cost"))
    out = out.withColumn("active_pct", F.when(F.col("resources") > 0,
                                              F.round(F.col("active") * 100.0 / F.col("resources"))).cast("int"))
    if service_cost is not None:
        out = out.crossJoin(service_cost.select(F.col("total_cost").alias("service_cost")))
    else:
        out = out.withColumn("service_cost", F.col("inventory_cost").cast(SUM_TYPE))
    return out.withColumn("cost_per_resource", F.try_divide(F.col("service_cost").cast("double"), F.col("resources")))


def inventory_type_counts(merged: DataFrame) -> DataFrame:
    """Count and cost per resource type of the merged inventory."""
    return (merged.groupBy(inventory_type("canonical_id", F.lit("Other")).alias("type"))
            .agg(F.count(F.lit(1)).alias("resources"), F.sum("cost").cast("decimal(38,6)").alias("cost")))


def resource_inventory_tags(costs: DataFrame) -> DataFrame:
    """Owner and project tags of each merged resource, merged by key over its member rows.

    The cheapest member that has a key gives its value; ties go to the largest
    resource id, then value.
    """
    pairs = F.array(*[F.struct(F.lit(key).alias("tag_key"), F.col(column).alias("tag_value"))
                      for key, column in (("user_owner", "owner_tag"), ("user_project", "project_tag"))])
    rows = costs.select(canonical_id("resource_id").alias("canonical_id"), "resource_id", "cost", F.explode(pairs).alias("t"))
    rows = rows.select("canonical_id", "resource_id", "cost", "t.*").where("tag_value <> ''")
    return rows.groupBy("canonical_id", "tag_key").agg(
        F.max_by("tag_value", F.struct(-F.col("cost"), "resource_id", "tag_value")).alias("tag_value"))


# What an event's name says it did to the resource; tagging is neither.
LIFECYCLE_WORDS = {"create": ["create", "launch", "run"], "delete": ["delete", "terminate", "remove"]}


def lifecycle_key() -> Column:
    """What audit events and lifecycle maps tell resources apart by: the lower-cased short id, else the ARN's tail."""
    return F.lower(F.coalesce(nonblank("resource_short"), arn_tail(nonblank("resource_arn"))))


def lifecycle_events(audit: DataFrame) -> DataFrame:
    """The first creation and the last deletion of every resource in the audit log."""
    arn = nonblank("resource_arn")
    name, t, actor, ip = F.lower("eventname"), F.col("eventtime_parsed"), F.col("useridentity_arn"), F.col("sourceipaddress")
    kinds = F.filter(F.array(*[F.when(contains_any(name, words), F.lit(kind)) for kind, words in LIFECYCLE_WORDS.items()]), lambda k: k.isNotNull())
    events = audit.where(t.isNotNull() & ~name.contains("tags")).select(
        F.explode(kinds).alias("kind"), lifecycle_key().alias("resource_key"), arn.alias("arn"),
        t.alias("event_time"), actor.alias("actor_arn"), ip.alias("source_ip")).where("trim(resource_key) <> ''")
    micros = F.unix_micros("event_time")
    order = F.struct(F.when(F.col("kind") == "create", micros).otherwise(-micros).alias("o"), F.col("actor_arn").isNull().alias("a"), "actor_arn",
                     F.col("source_ip").isNull().alias("i"), "source_ip", "event_time")
    return events.groupBy("kind", "resource_key").agg(F.min("arn").alias("resource_arn"), F.min(order).alias("e")).select(
        "kind", "resource_key", "resource_arn", "e.event_time", "e.actor_arn", "e.source_ip")
