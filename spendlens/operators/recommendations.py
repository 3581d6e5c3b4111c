"""Savings recommendations: newest snapshot, one row per id, display shaping,
tags, categories, detail summaries, allow-lists and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions import recs as R
from spendlens.functions import tags
from spendlens.functions.money import SUM_TYPE, sum_cost
from spendlens.functions.resources import canonical_id, display_name
from spendlens.functions.text import contains_any, nonblank


def latest_snapshot(recs: DataFrame, account: str | None = None) -> DataFrame:
    """Rows of the newest ``date`` of the whole table, then optionally one account.

    The newest date is a scalar subquery, which becomes a partition filter
    when the table is partitioned by ``date``.
    """
    newest = recs.select(F.max("date")).scalar()
    out = recs.where(F.col("date") == newest)
    return out.where(F.col("account_id") == F.lit(account)) if account else out


def latest_recommendations(snap: DataFrame) -> DataFrame:
    """One row per id: the row with the newest parseable refresh time (NULL last).

    A ``min_by`` hash aggregate keeps the chosen row; ties fall to a row hash.
    """
    cols = [c for c in snap.columns]
    t = R.refresh_time()
    order = F.struct(t.isNull().alias("n"), (-F.unix_micros(t)).alias("o"),
                     F.xxhash64(*[F.col(c) for c in cols]).alias("h"))
    picked = snap.groupBy("recommendation_id").agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) for c in cols]).withColumn("last_refresh", R.refresh_time())


def shape_recommendations(recs: DataFrame, fallback_on_blank: bool = False) -> DataFrame:
    """Display records: savings number, severity, account label, title, description,
    last activity and boolean flags."""
    label = F.coalesce(nonblank("account_name"), F.col("account_id"))
    cur, new = F.col("current_resource_type"), F.col("recommended_resource_type")
    changed = R.nonempty(new).isNotNull() & ~new.eqNullSafe(cur)
    parts = [R.nonempty(cur), F.when(changed, F.concat(F.lit("→ "), new)), R.nonempty(F.col("resource_arn")),
             F.concat(F.lit("("), R.nonempty(label), F.lit(")"))]
    title = F.concat_ws(" · ", *parts)
    description = F.concat_ws(" · ", R.nonempty(F.col("recommendation_source")), R.nonempty(F.col("region")))
    last = F.coalesce(R.nonempty(F.col("last_refresh_timestamp")), F.col("date"))
    return recs.select(
        "recommendation_id", "date", R.savings(fallback_on_blank).alias("savings"), R.severity().alias("severity"),
        label.alias("account_label"),
        F.when(title == "", F.col("recommendation_id")).otherwise(title).alias("title"),
        description.alias("description"), last.alias("last_activity"),
        F.coalesce(F.col("restart_needed") == "true", F.lit(False)).alias("restart_needed"),
        F.coalesce(F.col("rollback_possible") == "true", F.lit(False)).alias("rollback_possible"))


def recommendation_tags(recs: DataFrame) -> DataFrame:
    """Long table of (id, key, value) parsed from tag text like ``{k=v, k2=v2}``.

    Pairs split before ``key=``, so values may hold commas and '='; each pair
    splits at its first '='; a repeated key keeps its last value.
    """
    body = F.regexp_replace(F.regexp_replace(F.trim("tags"), r"^\{", ""), r"\}$", "")
    pairs = (recs.where(F.col("tags").isNotNull())
             .select("recommendation_id", F.posexplode(F.split(body, R.TAG_SPLIT)).alias("pos", "pair"))
             .where(F.instr("pair", "=") > 0))
    kv = pairs.select("recommendation_id", "pos", F.trim(F.substring_index("pair", "=", 1)).alias("tag_key"),
                      F.trim(F.expr("substr(pair, instr(pair, '=') + 1)")).alias("tag_value"))
    return (kv.where(F.col("tag_key") != "").groupBy("recommendation_id", "tag_key")
            .agg(F.max_by("tag_value", "pos").alias("tag_value")))


def classify_recommendations(recs: DataFrame) -> DataFrame:
    return recs.select("recommendation_id", R.category().alias("category"))


def _json(path: str) -> F.Column:
    return F.get_json_object(F.col("recommended_resource_details"), path)


# How many values of an unknown configuration are shown.
SHOWN_PAIRS = 6


def _readable_pairs(json: F.Column) -> F.Column:
    """The first values of a JSON object of any shape as ``key: value`` text, those of objects in it included; NULL if none."""
    def entries(text: F.Column) -> F.Column:
        return F.map_entries(F.from_json(text, "map<string,string>"))

    values = F.flatten(F.transform(entries(json), lambda e: F.coalesce(F.when(e["value"].startswith("{"), entries(e["value"])), F.array(e))))
    known = F.slice(F.filter(values, lambda e: e["value"].isNotNull()), 1, SHOWN_PAIRS)
    return F.nullif(F.array_join(F.transform(known, lambda e: F.concat_ws(": ", e["key"], e["value"])), " · "), F.lit(""))


def recommendation_details(recs: DataFrame) -> DataFrame:
    """One readable line per recommendation from the detail JSON's top-level shape.

    Volumes: type, GiB, IOPS, MB/s. Reservations: count x instance, term,
    payment, region. Instances: type, region. Anything else, and shapes without
    these values: the first six values of the configuration with their names. Of
    several top-level keys, a volume comes before a reservation, an instance and
    the rest. Invalid JSON and objects without keys give NULL.
    """
    d = F.col("recommended_resource_details")
    keys = F.json_object_keys(d)
    shapes = (("ebs", "volume"), ("reserved", "reservation"), ("ec2", "instance"))

    def first_with(words: tuple[str, str]) -> F.Column:
        return F.get(F.filter(keys, lambda k: contains_any(F.lower(k), list(words))), F.lit(0))

    top = F.coalesce(*[first_with(words) for words in shapes], F.get(keys, F.lit(0)))
    low = F.lower("_top")
    recs = recs.withColumn("_top", top)
    conf = F.expr("get_json_object(recommended_resource_details, concat('$[\\'', _top, '\\'].configuration'))")
    region = F.expr("get_json_object(recommended_resource_details, concat('$[\\'', _top, '\\'].region'))")

    def get(p: str) -> F.Column:
        return F.get_json_object(conf, p)

    volume = F.concat_ws(" · ", get("$.storage.type"),
                         F.concat(get("$.storage.sizeInGb"), F.lit(" GiB")),
                         F.concat(get("$.storage.iops"), F.lit(" IOPS")),
                         F.concat(get("$.storage.throughput"), F.lit(" MB/s")))

    def bought(name: str) -> F.Column:
        # Some exports nest the purchase, others give it directly.
        return F.coalesce(get(f"$.reservedInstances.{name}"), get(f"$.{name}"))

    reserved = F.concat_ws(" · ", F.concat_ws(" x ", bought("numberOfInstancesToPurchase"),
                                              F.coalesce(get("$.instance.type"), get("$.instanceType"))),
                           bought("term"), bought("paymentOption"), F.coalesce(bought("reservedInstancesRegion"), region))
    instance = F.concat_ws(" · ", F.coalesce(get("$.instance.type"), get("$.instance.dbInstanceClass")), region)
    kind = (F.when(low.contains("ebs") | low.contains("volume"), F.lit("volume"))
            .when(low.contains("reserved") | low.contains("reservation"), F.lit("reservation"))
            .when(low.contains("ec2") | low.contains("instance"), F.lit("instance"))
            .when(F.col("_top").isNotNull(), F.lit("other")))
    summary = (F.when(kind == "volume", volume).when(kind == "reservation", reserved)
               .when(kind == "instance", instance))
    line = F.coalesce(R.nonempty(summary), _readable_pairs(conf), _readable_pairs(d))
    return recs.select("recommendation_id", F.col("_top").alias("detail_type"), kind.alias("detail_kind"),
                       F.when(F.try_parse_json(d).isNotNull(), line).alias("summary"))


def volume_upgrades(recs: DataFrame) -> DataFrame:
    """gp2 volumes can move to gp3; gp3 has no upgrade; other types none."""
    storage = F.coalesce(_json("$.ebsVolume.configuration.storage.type"), _json("$.volume.configuration.storage.type"))
    gp2 = F.coalesce(storage.contains("gp2"), F.lit(False))
    return recs.select("recommendation_id", storage.alias("storage_type"),
                       F.when(gp2, F.lit("gp3")).alias("upgrade"), gp2.alias("has_upgrade"))


# Allow-lists for client exports (exact, case-sensitive).
EXPORT_ACTIONS = ["Rightsize", "Stop", "Upgrade", "PurchaseSavingsPlans", "PurchaseReservedInstances",
                  "MigrateToGraviton"]
EXPORT_EFFORTS = ["VeryLow", "Low", "Medium", "High", "VeryHigh"]
EXPORT_RESOURCE_TYPES = ["Ec2Instance", "LambdaFunction", "EbsVolume", "EcsService", "Ec2AutoScalingGroup",
                         "Ec2InstanceSavingsPlans", "ComputeSavingsPlans", "SageMakerSavingsPlans",
                         "Ec2ReservedInstances", "RdsReservedInstances", "OpenSearchReservedInstances",
                         "RedshiftReservedInstances", "ElastiCacheReservedInstances"]


def filter_recommendations(recs: DataFrame, severity: str | None = None, actions=EXPORT_ACTIONS,
                           efforts=EXPORT_EFFORTS, types=EXPORT_RESOURCE_TYPES) -> DataFrame:
    """Keep one severity, or rows passing the action, effort and type allow-lists."""
    if severity is not None:
        return recs.where(R.severity() == F.lit(severity))
    return recs.where(F.col("action_type").isin(list(actions)) & F.col("implementation_effort").isin(list(efforts))
                      & F.col("current_resource_type").isin(list(types)))


def recommendations_feed(recs: DataFrame, account: str | None = None) -> DataFrame:
    """Current recommendations: newest snapshot, optional account, newest refresh per
    id, with savings, severity, account label and category."""
    latest = latest_recommendations(latest_snapshot(recs, account))
    return latest.select(
        "recommendation_id", "account_id",
        F.coalesce(nonblank("account_name"), F.col("account_id")).alias("account_label"),
        "action_type", R.savings(fallback_on_blank=True).alias("savings"), R.severity().alias("severity"),
        R.category().alias("category"), "last_refresh")


def savings_summary(feed: DataFrame, severity: str | None = None) -> DataFrame:
    """Count and savings per category (all three always present) for one severity,
    plus a TOTAL row over all rows; computed in one pass."""
    keep = F.lit(True) if severity is None else (F.col("severity") == F.lit(severity))
    aggs = []
    for i, name in enumerate(R.CATEGORIES):
        hit = keep & (F.col("category") == F.lit(name))
        aggs += [F.count(F.when(hit, 1)).alias(f"c{i}"), F.coalesce(F.sum(F.when(hit, F.col("savings"))), F.lit(0.0)).alias(f"s{i}")]
    aggs += [F.count(F.lit(1)).alias("c3"), F.coalesce(F.sum("savings"), F.lit(0.0)).alias("s3")]
    one = feed.agg(*aggs)
    names = R.CATEGORIES + ["TOTAL"]
    rows = F.array(*[F.struct(F.lit(n).alias("category"), F.col(f"c{i}").cast("long").alias("count"),
                              F.col(f"s{i}").cast("double").alias("savings")) for i, n in enumerate(names)])
    return one.select(F.inline(rows))


def top_recommendations(snap: DataFrame, k: int = 10) -> DataFrame:
    """Chat form: the ``k`` largest after-discount savings in the snapshot (ids may repeat)."""
    s = R.number("estimated_monthly_savings_after_discount")
    out = snap.withColumn("_s", s).orderBy(F.col("_s").desc_nulls_last(), F.col("current_resource_summary").asc(),
                                           F.col("recommended_resource_summary").asc()).limit(k)
    return out.select("current_resource_type", F.col("current_resource_summary").alias("resource_id"),
                      F.round("_s", 2).cast("double").alias("monthly_savings"), "implementation_effort",
                      F.col("recommended_resource_summary").alias("recommendation"))


# Export column names and their source columns, in file order.
EXPORT_COLUMNS = [
    ("account_id", "account_id"), ("action_type", "action_type"), ("currency_code", "currency_code"),
    ("current_resource_summary", "current_resource_summary"), ("current_resource_type", "current_resource_type"),
    ("estimated_monthly_cost", "estimated_monthly_cost_after_discount"),
    ("estimated_monthly_savings", "estimated_monthly_savings_after_discount"),
    ("estimated_savings_percentage", "estimated_savings_percentage_after_discount"),
    ("implementation_effort", "implementation_effort"), ("last_refresh_timestamp", "last_refresh_timestamp"),
    ("recommendation_id", "recommendation_id"), ("lookback_period_in_days", "recommendation_lookback_period_in_days"),
    ("recommended_resource_summary", "recommended_resource_summary"),
    ("recommended_resource_type", "recommended_resource_type"), ("region", "region"),
    ("resource_arn", "resource_arn"), ("resource_id", None), ("restart_needed", "restart_needed"),
    ("rollback_possible", "rollback_possible"), ("source", "recommendation_source"), ("tags", "tags"),
]


def export_rows(recs: DataFrame) -> DataFrame:
    """Current allow-listed recommendations in the 21-column export layout."""
    rows = filter_recommendations(latest_recommendations(latest_snapshot(recs)))
    cols = []
    for name, src in EXPORT_COLUMNS:
        value = display_name("resource_arn") if src is None else F.col(src)
        cols.append(F.coalesce(value, F.lit("")).alias(name))
    return rows.select(*cols)


def followed_recommendations(recs: DataFrame) -> DataFrame:
    """One row per recommendation over all snapshots: first and last seen, open or not, and its savings and resource then.

    Within a snapshot the row with the newest refresh time counts, then the one
    with the largest savings.
    """
    t, savings = R.refresh_time(), R.savings(fallback_on_blank=True)
    best = F.struct(t.isNull().alias("a"), (-F.unix_micros(t)).alias("b"), (-savings).alias("c"), F.col("account_id").isNull().alias("d"),
                    F.col("account_id").alias("account_id"), F.col("action_type").isNull().alias("e"), F.col("action_type").alias("action_type"),
                    F.col("resource_arn").isNull().alias("f"), F.col("resource_arn").alias("resource_arn"))
    seen = recs.groupBy("recommendation_id", "date").agg(F.min(best).alias("row"))
    newest = recs.select(F.max("date")).scalar()
    found = seen.groupBy("recommendation_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("snapshots"),
        F.min_by("row", "date").alias("first"), F.max_by("row", "date").alias("last"))
    zero = F.lit(0.0)  # 0 - x never shows as -0.0
    return found.select("recommendation_id", "last.account_id", "last.action_type", "first_date", "last_date", "snapshots",
                        (F.col("last_date") == newest).alias("is_open"), (zero - F.col("first.c")).alias("first_savings"),
                        (zero - F.col("last.c")).alias("last_savings"), "last.resource_arn")


def recommendation_history(recs: DataFrame) -> DataFrame:
    """When each recommendation appeared, was last seen, and how its savings changed."""
    return followed_recommendations(recs).drop("resource_arn")


# Days compared before and after a recommendation disappears, and the days of a month.
WEEK, MONTH = 7, 30


def realised_savings(recs: DataFrame, u: DataFrame) -> DataFrame:
    """Whether recommendations that disappeared lowered the bill: their resource's cost in the week before and after.

    ``u`` holds usage rows of any date, which are added up per resource and day
    before they meet the recommendations. A resource without any charge has no
    cost, one without charges in a week cost 0 then. The difference is scaled to
    a month, to compare with the monthly savings that were promised.
    """
    dates = recs.select("date").distinct()
    # One row per snapshot, a few each month.
    following = dates.alias("d").join(dates.alias("n"), F.expr("n.date > d.date")).groupBy(F.col("d.date").alias("last_date")).agg(F.min("n.date").alias("gone_date"))
    gone = followed_recommendations(recs).where("not is_open").join(following, "last_date").withColumn("resource", _resource("resource_arn"))
    days = (u.select(_resource("line_item_resource_id").alias("resource"), "usage_date", "line_item_unblended_cost").where("resource is not null")
            .groupBy("resource", "usage_date").agg(sum_cost().alias("cost")))
    last, first = F.to_date("last_date"), F.to_date("gone_date")

    def week(start, end) -> F.Column:
        inside = F.col("usage_date").between(start, end)
        return F.when(F.count("usage_date") > 0, F.coalesce(F.sum(F.when(inside, F.col("cost"))), F.lit(0))).cast(SUM_TYPE)

    keys = ["recommendation_id", "resource_arn", "last_date", "gone_date", F.col("last_savings").alias("promised_savings")]
    found = gone.join(days, "resource", "left").groupBy(*keys).agg(
        week(F.date_sub(last, WEEK - 1), last).alias("cost_before"), week(first, F.date_add(first, WEEK - 1)).alias("cost_after"))
    return found.withColumn("realised_savings", (F.col("cost_before").cast("double") - F.col("cost_after").cast("double")) * MONTH / WEEK)


def _resource(column: str) -> F.Column:
    """A resource's canonical id without regard to case and outer spaces; NULL when blank."""
    return F.lower(nonblank(canonical_id(column)))


def charged_resources(u: DataFrame) -> DataFrame:
    """One row per charged resource: its cost, and the owner and the project that most of it was charged to.

    Charges are added up per resource, owner and project first, so a resource
    with very many charges is a few rows before anything is compared.
    """
    sums = (u.select(_resource("line_item_resource_id").alias("resource"), tags.owner().alias("owner"), tags.project().alias("project"),
                     "line_item_unblended_cost").where("resource is not null")
            .groupBy("resource", "owner", "project").agg(sum_cost().alias("cost")))
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("owner", "project")])
    totals = (sums.select("resource", "cost", F.explode(named).alias("n")).groupBy("resource", "n.kind", "n.name")
              .agg(F.sum("cost").cast(SUM_TYPE).alias("cost")))

    def most(kind: str) -> F.Column:
        best = F.min(F.when((F.col("kind") == kind) & F.col("name").isNotNull(), F.struct((-F.col("cost")).alias("c"), "name")))
        return best["name"].alias(kind)

    return totals.groupBy("resource").agg(
        F.sum(F.when(F.col("kind") == "owner", F.col("cost"))).cast(SUM_TYPE).alias("billed_cost"), most("owner"), most("project"))


def savings_action_list(recs: DataFrame, u: DataFrame) -> DataFrame:
    """Who can act on each current recommendation: its resource's billed cost, main owner and main project.

    One row per recommendation of the newest snapshot, with or without charges.
    Of an id's rows the newest refresh counts, then the largest savings, then
    the smallest ARN. A recommendation and a charge belong together when their
    canonical ids are equal, whatever the account.
    """
    t, savings, arn = R.refresh_time(), R.savings(fallback_on_blank=True), F.col("resource_arn")
    best = F.min(F.struct(t.isNull().alias("a"), (-F.unix_micros(t)).alias("b"), (-savings).alias("c"), arn.isNull().alias("d"), "resource_arn"))
    current = latest_snapshot(recs).groupBy("recommendation_id").agg(best.alias("row")).select(
        "recommendation_id", "row.resource_arn", (F.lit(0.0) - F.col("row.c")).alias("savings"))
    return current.withColumn("resource", _resource("resource_arn")).join(charged_resources(u), "resource", "left").select(
        "recommendation_id", "resource_arn", "savings", "billed_cost", "owner", "project")
