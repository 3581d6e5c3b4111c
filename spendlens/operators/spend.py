"""Spend breakdowns: totals, headline figures, by account, service and region.

Inputs are usage rows (see ``filters.usage_rows``). Every breakdown is one
partial/final hash aggregation; results are small (one row per group), so
ranking windows and top-k sorts run only on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import labels, tags
from spendlens.functions.money import COST, cost_or_zero, round_double, round_to, share_pct, sum_cost
from spendlens.functions.resources import billing_type, short_id
from spendlens.functions.text import after_last, contains_any

ACCOUNT = "line_item_usage_account_id"
ACCOUNT_NAME = "line_item_usage_account_name"
PRODUCT_CODE = "line_item_product_code"


# What usage rows are told apart by when they are added up; maps are cut down to the keys that breakdowns use.
SUMMARY_KEYS = ["usage_date", ACCOUNT, PRODUCT_CODE, "product_location", "product_region_code", "bill_billing_entity"]
SUMMARY_ENTRIES = {"product": ["product_name"], "cost_category": [tags.OU_KEY, tags.CATEGORY_KEY]}


def summarize_usage(u: DataFrame) -> DataFrame:
    """Add usage rows up per day, account, service and place, in the columns they had.

    Breakdowns by account, service, region, unit or category give the same
    result over these far fewer rows. Rows that charge something stay apart from
    the others, so that an account with charges still counts as active. Figures
    by resource, owner or project need the rows themselves.
    """
    entries = {f"{column}_{i}": F.try_element_at(column, F.lit(key))
               for column, keys in SUMMARY_ENTRIES.items() for i, key in enumerate(keys)}
    sums = u.groupBy(*SUMMARY_KEYS, (cost_or_zero() > 0).alias("charged"), *[value.alias(name) for name, value in entries.items()]).agg(
        F.max(ACCOUNT_NAME).alias(ACCOUNT_NAME), sum_cost().alias(COST))
    maps = [F.create_map(*[c for i, key in enumerate(keys) for c in (F.lit(key), F.col(f"{column}_{i}"))]).alias(column)
            for column, keys in SUMMARY_ENTRIES.items()]
    return sums.select(*SUMMARY_KEYS, ACCOUNT_NAME, COST, *maps)


def total_cost(u: DataFrame) -> DataFrame:
    """One row: the exact total rounded to the cent; 0 on no rows."""
    return u.agg(round_to(sum_cost(), 2).alias("total_cost"))


def summary_kpis(u: DataFrame) -> DataFrame:
    """Headline figures in one row: total, active accounts, support and marketplace
    spend, and the top service, region and account with their shares.

    One scan: a pre-aggregate at (service, region, account) grain, grouping
    sets for each dimension and the grand total, then one global aggregate
    that picks each top label with ``min_by`` (largest cost, then smallest
    label) restricted to its grouping set. Empty input gives zeros and N/A.
    """
    code = F.col(PRODUCT_CODE)
    cost = cost_or_zero()
    grain = (u.groupBy(labels.service_raw().alias("service"), labels.region_code_label().alias("region"),
                       F.col(ACCOUNT).alias("account"))
             .agg(F.sum(cost).alias("cost"),
                  F.sum(F.when(F.lower(code).contains("support"), cost)).alias("support"),
                  F.sum(F.when(F.col("bill_billing_entity") == "AWS Marketplace", cost)).alias("marketplace"),
                  F.max(F.col(COST) > 0).alias("positive")))
    sets = (grain.groupingSets([["service"], ["region"], ["account"], []], "service", "region", "account")
            .agg(F.sum("cost").alias("cost"), F.sum("support").alias("support"),
                 F.sum("marketplace").alias("marketplace"), F.max("positive").alias("positive"),
                 F.grouping_id().alias("gid")))
    # grouping_id bits follow (service, region, account): 1 marks a rolled-up column.
    gids = {"service": 3, "region": 5, "account": 6}
    grand = F.col("gid") == 7
    zero = F.lit(0).cast("decimal(38,10)")
    aggs = [F.coalesce(F.sum(F.when(grand, F.col("cost"))), zero).alias("total"),
            F.count(F.when((F.col("gid") == gids["account"]) & F.col("positive"), 1)).alias("active_accounts"),
            F.coalesce(F.sum(F.when(grand, F.col("support"))), zero).alias("support"),
            F.coalesce(F.sum(F.when(grand, F.col("marketplace"))), zero).alias("marketplace")]
    for dim, gid in gids.items():
        mine = F.col("gid") == gid
        aggs.append(F.min_by(F.struct(F.col(dim).alias("l"), F.col("cost").alias("c")),
                             F.when(mine, F.struct((-F.col("cost")).alias("o"), F.col(dim).alias("l"))))
                    .alias(f"_{dim}"))
    out = sets.agg(*aggs)
    cols = [round_to("total", 2).alias("total_cost"), F.col("active_accounts"),
            round_to("support", 2).alias("support_cost"), round_to("marketplace", 2).alias("marketplace_cost")]
    for dim in gids:
        cols += [F.coalesce(F.col(f"_{dim}.l"), F.lit("N/A")).alias(f"top_{dim}"),
                 round_to(F.coalesce(F.col(f"_{dim}.c"), zero), 2).alias(f"top_{dim}_cost")]
    pcts = [("support_pct", F.col("support")), ("marketplace_pct", F.col("marketplace"))]
    pcts += [(f"top_{dim}_pct", F.coalesce(F.col(f"_{dim}.c"), zero)) for dim in gids]
    cols += [round_double(share_pct(src, "total"), 2).alias(name) for name, src in pcts]
    return out.select(*cols)


def cost_by_account(u: DataFrame) -> DataFrame:
    """Spend per usage account with its largest name; all totals kept."""
    return (u.groupBy(F.col(ACCOUNT).alias("account_id"))
            .agg(F.max(ACCOUNT_NAME).alias("account_name"), sum_cost().alias("total_cost")))


def account_breakdown_chat(u: DataFrame) -> DataFrame:
    """Chat form: positive account totals to the cent."""
    return (cost_by_account(u).where(F.col("total_cost") > 0)
            .select("account_id", "account_name", round_to("total_cost", 2).alias("total_cost")))


def first_rows(ordered: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows, or all of them without a limit."""
    return ordered if limit is None else ordered.limit(limit)


def cost_by_service(u: DataFrame, limit: int | None = 500) -> DataFrame:
    """The ``limit`` costliest (service, product code, location) groups with
    positive spend, labelled with short service aliases.

    The cap is applied before the positivity filter, so groups without spend can use it up.
    """
    grouped = (u.groupBy(labels.service_raw().alias("service_raw"), F.col(PRODUCT_CODE).alias("code"),
                         F.col("product_location").alias("location"))
               .agg(sum_cost().alias("total_cost")))
    ordered = grouped.orderBy(F.col("total_cost").desc(), F.col("service_raw").asc_nulls_last(),
                              F.col("code").asc_nulls_last(), F.col("location").asc_nulls_last())
    top = first_rows(ordered, limit).where(F.col("total_cost") > 0)
    return top.select(
        "service_raw", labels.service_alias("service_raw").alias("service"),
        F.coalesce("code", "service_raw").alias("product_code"),
        F.when(F.col("location").isNull() | (F.col("location") == ""), F.lit("NoRegion"))
        .otherwise(F.col("location")).alias("region"),
        "total_cost")


def cost_by_region(u: DataFrame) -> DataFrame:
    """Spend per display location with global spellings folded into Global."""
    return (u.groupBy(labels.location_label().alias("region")).agg(sum_cost().alias("total_cost"))
            .where(F.col("total_cost") > 0))


def region_breakdown_chat(u: DataFrame) -> DataFrame:
    """Chat form: positive totals per raw location to the cent."""
    return (u.groupBy(F.col("product_location").alias("region")).agg(sum_cost().alias("total_cost"))
            .where(F.col("total_cost") > 0).select("region", round_to("total_cost", 2).alias("total_cost")))


def _ranked_head(df: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k (top-k, then a window on k rows)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_regions(regions: DataFrame, k: int = 8) -> DataFrame:
    out = _ranked_head(regions, [F.col("total_cost").desc(), F.col("region").asc()], k)
    return out.select(F.col("rank").cast("int"), "region", "total_cost")


def account_rank_share(accounts: DataFrame, total: DataFrame) -> DataFrame:
    """Every account ranked by spend, with its share of the 2-place scope total.

    The window runs over the per-account table (one row per account, a
    bounded set), not over line items.
    """
    w = Window.orderBy(F.col("total_cost").desc(), F.col("account_id").asc())
    t = total.select(F.col("total_cost").alias("_total"), F.lit(1).alias("_k"))
    return (accounts.withColumn("_k", F.lit(1)).join(F.broadcast(t), "_k")
            .select(F.row_number().over(w).cast("int").alias("rank"), "account_id",
                    labels.account_label("account_name", "account_id").alias("label"),
                    "total_cost", share_pct("total_cost", "_total").alias("share_pct")))


def region_rank_share(regions: DataFrame, total: DataFrame) -> DataFrame:
    """Every region ranked by spend, with its share of the 2-place scope total.

    There are as many rows as places to buy services in, so one window may rank them.
    """
    w = Window.orderBy(F.col("total_cost").desc(), F.col("region").asc())
    return regions.crossJoin(F.broadcast(total.select(F.col("total_cost").alias("_total")))).select(
        F.row_number().over(w).cast("int").alias("rank"), "region", "total_cost",
        share_pct("total_cost", "_total").alias("share_pct"))


# The invoice part that each line type belongs to; all others are usage.
INVOICE_PARTS = {"tax": ["Tax"], "credits": ["Credit"], "refunds": ["Refund"], "discounts": ["EdpDiscount", "SppDiscount"]}


def invoice_bridge(b: DataFrame) -> DataFrame:
    """Per billing month and account, the parts that add up from usage to the invoice total.

    Rows without a line type are a part of their own. ``late_cost`` is the part of
    the usage that belongs to earlier months than the bill.
    """
    kind = F.col("line_item_line_item_type")
    month = F.trunc(F.to_date("bill_billing_period_start_date"), "month")
    adjusted = kind.isin([t for types in INVOICE_PARTS.values() for t in types])
    usage = kind.isNotNull() & ~adjusted
    late = F.trunc(F.to_date("line_item_usage_start_date"), "month") < month

    def part(rows) -> F.Column:
        return sum_cost(F.when(rows, F.col(COST)))

    return b.groupBy(month.alias("billing_month"), F.col("bill_payer_account_id").alias("payer_account_id"),
                     F.col("line_item_usage_account_id").alias("account_id")).agg(
        part(usage).alias("usage_cost"), part(usage & late).alias("late_cost"),
        *[part(kind.isin(types)).alias(name) for name, types in INVOICE_PARTS.items()],
        part(kind.isNull()).alias("untyped"), sum_cost().alias("invoice_total"))


def paginate(df: DataFrame, order: list, page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``order`` with a 1-based row_number.

    Planned as a top-k of ``page*size`` rows; only those rows are numbered.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    head = _ranked_head(df, order, page * size, "row_number")
    return head.where(F.col("row_number") > (page - 1) * size)


def page_size(n_columns: int) -> int:
    """15 rows per page, or 10 when a table has five or more columns."""
    return 10 if n_columns >= 5 else 15


def paginate_costs(accounts: DataFrame, page: int = 1) -> DataFrame:
    size = page_size(len(accounts.columns))
    out = paginate(accounts, [F.col("total_cost").desc(), F.col("account_id").asc()], page, size)
    return out.select(F.col("row_number").cast("long"), "account_id", "account_name", "total_cost")


def service_rollup(u: DataFrame) -> DataFrame:
    """Per product code spend above one cent, with a display name, and a TOTAL row
    over all rows (dropped groups included)."""
    groups = (u.groupBy(F.col(PRODUCT_CODE).alias("code"))
              .agg(F.max(F.try_element_at("product", F.lit("product_name"))).alias("name"),
                   sum_cost().alias("cost")))
    listed = groups.where(F.col("cost") > F.lit(0.01)).select(
        F.coalesce("name", "code").alias("service"), round_to("cost", 2).alias("total_cost"),
        F.lit(False).alias("is_total"))
    total = groups.agg(F.lit("TOTAL").alias("service"),
                       round_to(F.coalesce(F.sum("cost"), F.lit(0)), 2).alias("total_cost"),
                       F.lit(True).alias("is_total"))
    return listed.unionByName(total)


# Compute usage categories: (usage-type substrings, category), first match wins.
COMPUTE_USAGE_RULES = [
    (["EBS"], "EBS"),
    (["NatGateway"], "NAT Gateways"),
    (["BoxUsage", "SpotUsage", "DedicatedUsage"], "EC2 Instances"),
    (["DataTransfer", "AWS-In", "AWS-Out"], "Data Transfer"),
]


def compute_usage_breakdown(u: DataFrame) -> DataFrame:
    """Compute-service spend split by usage type into instances, storage, NAT,
    data transfer and other."""
    ut = F.col("line_item_usage_type")
    cat = None
    for needles, name in COMPUTE_USAGE_RULES:
        cond = contains_any(ut, needles)
        cat = F.when(cond, F.lit(name)) if cat is None else cat.when(cond, F.lit(name))
    cat = cat.otherwise(F.lit("Other EC2"))
    return (u.where(F.col(PRODUCT_CODE) == "AmazonEC2").groupBy(cat.alias("category"))
            .agg(sum_cost().alias("total_cost")).where(F.col("total_cost") > 0)
            .select("category", round_to("total_cost", 2).alias("total_cost")))


def top_resources(u: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest resources with service, type, region, short id and account."""
    rid = F.col("line_item_resource_id")
    rows = u.where(rid.isNull() | (rid != ""))
    key = F.coalesce(rid, F.col("identity_line_item_id"))
    grouped = (rows.groupBy(labels.service_raw().alias("service_raw"), billing_type().alias("resource_type"),
                            labels.resource_region().alias("region"), short_id(key).alias("short_id"),
                            key.alias("resource_key"), F.col(ACCOUNT).alias("account_id"))
               .agg(F.max(ACCOUNT_NAME).alias("account_name"), sum_cost().alias("cost")))
    return grouped.orderBy(F.col("cost").desc(), F.col("resource_key").asc(), F.col("account_id").asc()).limit(k)


# Usage-type substrings that select each kind of compute resource.
USAGE_KINDS = {"volumes": ["EBS"], "gateways": ["NatGateway"], "instances": ["BoxUsage", "SpotUsage"]}


def top_usage_resources(u: DataFrame, kind: str = "volumes", k: int = 15) -> DataFrame:
    """Chat form: the ``k`` costliest compute volumes, NAT gateways or instances."""
    if kind not in USAGE_KINDS:
        raise ValueError(f"unknown kind: {kind}")
    rid = F.col("line_item_resource_id")
    rows = u.where((F.col(PRODUCT_CODE) == "AmazonEC2") & rid.isNotNull() & (rid != "")
                   & contains_any(F.col("line_item_usage_type"), USAGE_KINDS[kind]))
    grouped = (rows.groupBy(after_last(rid, "/").alias("resource_id"), F.col("line_item_usage_type").alias("usage_type"))
               .agg(round_to(sum_cost(), 2).alias("total_cost")))
    return grouped.orderBy(F.col("total_cost").desc(), "resource_id", "usage_type").limit(k)


def top_owners(u: DataFrame, k: int = 15) -> DataFrame:
    """Chat form: the ``k`` owners with most spend; untagged spend is one owner."""
    owner = F.coalesce(tags.owner(), F.lit("Untagged"))
    grouped = u.groupBy(owner.alias("owner")).agg(round_to(sum_cost(), 2).alias("total_cost"))
    return grouped.orderBy(F.col("total_cost").desc(), "owner").limit(k)


def service_region_shares(services: DataFrame) -> DataFrame:
    """Regroup the (capped, at most 500-row) service breakdown by service: totals,
    shares, each region's share of its service, and service and region counts."""
    by_service = Window.partitionBy("service")
    costliest = Window.partitionBy("service").orderBy(F.col("total_cost").desc(), F.col("product_code").asc())
    listed = services.agg(F.sum("total_cost").alias("_listed"),
                          F.countDistinct("service").alias("n_services"),
                          F.countDistinct("region").alias("n_regions"), F.lit(1).alias("_k"))
    out = (services.withColumn("service_total", F.sum("total_cost").over(by_service).cast("decimal(38,10)"))
           .withColumn("service_code", F.first("product_code").over(
               costliest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
           .withColumn("_k", F.lit(1)).join(F.broadcast(listed), "_k"))
    return out.select("service", "region", "product_code", "total_cost", "service_total",
                      share_pct("service_total", "_listed").alias("service_share"),
                      F.when(F.col("service_total") != 0,
                             F.col("total_cost").cast("double") * 100.0 / F.col("service_total").cast("double"))
                      .otherwise(F.lit(0.0)).alias("row_share"),
                      "service_code", "n_services", "n_regions")


def service_region_matrix(u: DataFrame) -> DataFrame:
    """Spend per aliased service and display location for every service (no cap),
    with the service total and each location's share of it.

    The window is partitioned by service over aggregated (service, location)
    rows, so each window holds one service's locations.
    """
    cells = (u.groupBy(labels.service_alias(labels.service_raw()).alias("service"),
                       labels.location_label().alias("region"))
             .agg(sum_cost().alias("total_cost")))
    total = F.sum("total_cost").over(Window.partitionBy("service")).cast("decimal(38,10)")
    return (cells.withColumn("service_total", total)
            .withColumn("region_share", F.when(F.col("service_total") != 0,
                                               F.col("total_cost").cast("double") * 100.0
                                               / F.col("service_total").cast("double")).otherwise(F.lit(0.0))))
