"""Runnable jobs: each takes a session and a folder of Parquet tables (one
``<name>.parquet`` per table) and returns the result DataFrame.

Keyword parameters give the period and options; the defaults describe the
December 2025 reporting month (with September-December 2025 for the
multi-month views), matching the bundled sample tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import labels, tags
from spendlens.functions import resources as res
from spendlens.operators import (access, allocation, bill_checks, carbon as carbon_ops, categories, chargeback, checks, filters,
                                 inventory, lifecycle_maps, listing)
from spendlens.operators import recommendations as rec_ops
from spendlens.operators import spend, trends
from spendlens.plans import report as report_plan
from spendlens.scope import Scope, to_date
from spendlens.session import materialize, new_output_dir, remove_own_folder
from spendlens.sources import exports, ingest
from spendlens.sources.tables import (read_access, read_billing, read_billing_raw, read_carbon, read_lifecycle,
                                      read_recommendations, table_path)
from spendlens.streaming import daily_cost as stream

START = "2025-12-01"
END = "2025-12-31"
AS_OF = "2025-12-31"
HISTORY_START = "2025-09-01"
SERVICE = "AmazonEC2"


def _usage(spark, tables_dir, start, end, excluded="adjustments", account=None) -> DataFrame:
    return filters.usage_rows(read_billing(spark, tables_dir), Scope.of(start, end, account=account), excluded)


# ---- spend -------------------------------------------------------------------

def total_cost(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """Total usage spend of the scope, to the cent."""
    return spend.total_cost(_usage(spark, tables_dir, start, end, account=account))


def summary_kpis(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """Headline figures of the scope in one row."""
    return spend.summary_kpis(_usage(spark, tables_dir, start, end, account=account))


def cost_by_account(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Spend per usage account across the organization."""
    return spend.cost_by_account(_usage(spark, tables_dir, start, end))


def account_breakdown_chat(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return spend.account_breakdown_chat(_usage(spark, tables_dir, start, end, "chat"))


def cost_by_service(spark: SparkSession, tables_dir: str, start=START, end=END, account=None, limit=500) -> DataFrame:
    return spend.cost_by_service(_usage(spark, tables_dir, start, end, account=account), limit)


def service_region_matrix(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """Spend per service and display location for every service, with each location's share."""
    return spend.service_region_matrix(_usage(spark, tables_dir, start, end, account=account))


def cost_by_region(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return spend.cost_by_region(_usage(spark, tables_dir, start, end, account=account))


def region_rank_share(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """All regions ranked by spend, each with its share of the period total."""
    u = _usage(spark, tables_dir, start, end, account=account)
    return spend.region_rank_share(spend.cost_by_region(u), spend.total_cost(u))


def invoice_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage, tax, credits, refunds and discounts that add up to each account's monthly invoice."""
    return spend.invoice_bridge(read_billing(spark, tables_dir))


def region_breakdown_chat(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return spend.region_breakdown_chat(_usage(spark, tables_dir, start, end, "chat"))


def top_regions(spark: SparkSession, tables_dir: str, start=START, end=END, account=None, k=8) -> DataFrame:
    return spend.top_regions(cost_by_region(spark, tables_dir, start, end, account), k)


def account_rank_share(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    u = _usage(spark, tables_dir, start, end)
    return spend.account_rank_share(spend.cost_by_account(u), spend.total_cost(u))


def paginate_costs(spark: SparkSession, tables_dir: str, start=START, end=END, page=2) -> DataFrame:
    return spend.paginate_costs(cost_by_account(spark, tables_dir, start, end), page)


def service_rollup(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return spend.service_rollup(_usage(spark, tables_dir, start, end, "chat"))


def compute_usage_breakdown(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return spend.compute_usage_breakdown(_usage(spark, tables_dir, start, end, "chat"))


def top_resources(spark: SparkSession, tables_dir: str, start=START, end=END, account=None, k=10) -> DataFrame:
    return spend.top_resources(_usage(spark, tables_dir, start, end, account=account), k)


def top_usage_resources(spark: SparkSession, tables_dir: str, start=START, end=END, kind="volumes", k=15) -> DataFrame:
    return spend.top_usage_resources(_usage(spark, tables_dir, start, end, "chat"), kind, k)


def top_owners(spark: SparkSession, tables_dir: str, start=START, end=END, k=15) -> DataFrame:
    return spend.top_owners(_usage(spark, tables_dir, start, end, "chat"), k)


def service_region_shares(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return spend.service_region_shares(cost_by_service(spark, tables_dir, start, end, account))


def breakdown_reconciliation(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Service, region, account, OU and project breakdowns against the scope total;
    computing the result fails when one does not reconcile."""
    return checks.breakdown_reconciliation(_usage(spark, tables_dir, start, end))


# ---- allocation --------------------------------------------------------------

def cost_by_owner(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.cost_by_owner(_usage(spark, tables_dir, start, end, account=account))


def owner_rank_share(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """Owners ranked by spend with their whole-percent share of the listed owners' total."""
    owners = allocation.cost_by_owner(_usage(spark, tables_dir, start, end, account=account), limit=None, with_resources=False)
    return listing.rank_and_share(owners, "total_cost", "owner", whole_percent=True)


def project_rank_share(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """Projects ranked by spend with their whole-percent share of the listed projects' total."""
    projects = allocation.cost_by_project(_usage(spark, tables_dir, start, end, account=account), limit=None)
    return listing.rank_and_share(projects, "total_cost", "project", whole_percent=True)


def dominant_project(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.dominant_project(_usage(spark, tables_dir, start, end, account=account))


def infer_projects(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.infer_projects(_usage(spark, tables_dir, start, end, account=account))


def cost_by_project(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.cost_by_project(_usage(spark, tables_dir, start, end, account=account))


def allocation_summary(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.allocation_summary(cost_by_owner(spark, tables_dir, start, end, account))


def allocation_members(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return allocation.allocation_members(_usage(spark, tables_dir, start, end, account=account))


def owner_members(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    """One row per owner and resource charged under that owner, with its owner-view type."""
    return allocation.owner_members(_usage(spark, tables_dir, start, end, account=account))


def member_csv_export(spark: SparkSession, tables_dir: str, start=START, end=END, output=None) -> DataFrame:
    """Write one CSV folder per owner of its charged resources; return the files read back."""
    members = allocation.owner_members(_usage(spark, tables_dir, start, end))
    return exports.export_members(spark, members, output or new_output_dir(spark, "member_csv_export"))


def project_member_csv_export(spark: SparkSession, tables_dir: str, start=START, end=END, output=None) -> DataFrame:
    """Write one CSV folder per project of its resources, inferred ones included; return the files read back."""
    members = allocation.allocation_members(_usage(spark, tables_dir, start, end)).withColumnRenamed("resource_key", "resource_id")
    return exports.export_members(spark, members, output or new_output_dir(spark, "project_member_csv_export"), "project")


def chargeback_statement(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """What each account charges its projects: their own spend and a part of the spend that no project owns."""
    return chargeback.chargeback_statement(_usage(spark, tables_dir, start, end))


# ---- trends ------------------------------------------------------------------

def daily_cost_by_service(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=END, account=None) -> DataFrame:
    return trends.daily_cost_by_service(_usage(spark, tables_dir, start, end, account=account))


def _daily_services(spark, tables_dir, start, end, account) -> DataFrame:
    return trends.stored_series(daily_cost_by_service(spark, tables_dir, start, end, account))


def daily_cost_trend(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return trends.daily_cost_trend(_usage(spark, tables_dir, start, end, account=account))


def daily_cost_by_account(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return trends.daily_cost_by_account(_usage(spark, tables_dir, start, end))


def weekly_cost_by_service(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=END, account=None) -> DataFrame:
    return trends.weekly_cost_by_service(_daily_services(spark, tables_dir, start, end, account))


def monthly_cost_by_service(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=END, account=None) -> DataFrame:
    return trends.monthly_cost_by_service(_daily_services(spark, tables_dir, start, end, account))


def monthly_cost_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=90) -> DataFrame:
    day = to_date(as_of)
    return trends.monthly_cost_trend(_usage(spark, tables_dir, day - dt.timedelta(days=days), day, "chat"))


def daily_total(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return trends.daily_total(_usage(spark, tables_dir, start, end, "chat"))


def cost_anomalies(spark: SparkSession, tables_dir: str, as_of=AS_OF, ratio=1.3, floor=1.0, k=15) -> DataFrame:
    day = to_date(as_of)
    rows = _usage(spark, tables_dir, day - dt.timedelta(days=14), day, "chat")
    return trends.cost_anomalies(rows, day, ratio, floor, k)


def service_resource_trends(spark: SparkSession, tables_dir: str, start=START, end=END, account=None, k=10) -> DataFrame:
    return trends.service_resource_trends(_usage(spark, tables_dir, start, end, account=account), k)


def dense_daily_service_series(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return trends.dense_daily_service_series(_daily_services(spark, tables_dir, start, end, account))


def top_series(spark: SparkSession, tables_dir: str, start=START, end=END, account=None, k=8, min_point=None) -> DataFrame:
    return trends.top_series(dense_daily_service_series(spark, tables_dir, start, end, account), k, min_point)


def trend_statistics(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return trends.trend_statistics(service_resource_trends(spark, tables_dir, start, end, account),
                                   top_series(spark, tables_dir, start, end, account))


def day_over_day(spark: SparkSession, tables_dir: str, start=START, end=END, as_of=AS_OF, account=None) -> DataFrame:
    return trends.day_over_day(daily_cost_trend(spark, tables_dir, start, end, account), as_of)


def month_end_forecast(spark: SparkSession, tables_dir: str, as_of="2025-12-15") -> DataFrame:
    """Each account's expected spend for the whole current month."""
    day = to_date(as_of)
    start = (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    return trends.month_end_forecast(_usage(spark, tables_dir, start, day), day)


def service_last_change(spark: SparkSession, tables_dir: str, start=START, end=END, account=None) -> DataFrame:
    return trends.service_last_change(service_resource_trends(spark, tables_dir, start, end, account))


def approx_daily_active_resources(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=END) -> DataFrame:
    return trends.approx_daily_active_resources(_usage(spark, tables_dir, start, end))


def cost_percentiles_by_service(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return trends.cost_percentiles_by_service(_usage(spark, tables_dir, start, end))


# ---- organization views ------------------------------------------------------

def ou_summary(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_summary(_usage(spark, tables_dir, start, end), "ou")


def ou_daily(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_daily(_usage(spark, tables_dir, start, end), "ou")


def ou_accounts(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_accounts(_usage(spark, tables_dir, start, end), "ou")


def top_service_per_ou(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.top_service_per_group(_usage(spark, tables_dir, start, end), "ou")


def ou_drilldown(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.ou_drilldown(_usage(spark, tables_dir, start, end))


def ou_top_series(spark: SparkSession, tables_dir: str, start=START, end=END, k=8, min_point=0.01) -> DataFrame:
    """Organization view: daily series of the ``k`` costliest units, hiding points of
    ``min_point`` or less."""
    return trends.top_series(ou_daily(spark, tables_dir, start, end), k, min_point, key="ou")


def category_summary(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_summary(_usage(spark, tables_dir, start, end), "category")


def category_daily(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_daily(_usage(spark, tables_dir, start, end), "category")


def category_services(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.group_services(_usage(spark, tables_dir, start, end), "category")


def top_service_per_category(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.top_service_per_group(_usage(spark, tables_dir, start, end), "category")


def category_drilldown(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return categories.category_drilldown(_usage(spark, tables_dir, start, end))


def category_top_series(spark: SparkSession, tables_dir: str, start=START, end=END, k=8,
                        min_point=0.01) -> DataFrame:
    """Daily series of the ``k`` costliest product categories, hiding points of
    ``min_point`` or less."""
    return trends.top_series(category_daily(spark, tables_dir, start, end), k, min_point, key="category")


# ---- questions about a bill ------------------------------------------------------

def remove_redelivered_charges(spark: SparkSession, tables_dir: str, output=None) -> DataFrame:
    """Write the billing table with each charge once; return it with the number of copies there were."""
    merged = bill_checks.merge_redelivered(read_billing_raw(spark, table_path(tables_dir, "billing")))
    return materialize(spark, merged, "billing_once", output)


def charges_after_deletion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources still billed after their recorded deletion, with the cost to stop or claim back."""
    return bill_checks.charges_after_deletion(read_billing(spark, tables_dir), read_lifecycle(spark, tables_dir, "deletion_map"))


def cost_change_drivers(spark: SparkSession, tables_dir: str, before=("2025-11-01", "2025-11-30"), after=(START, END)) -> DataFrame:
    """Why spend changed between two periods, per account and product."""
    return bill_checks.cost_change_drivers(read_billing(spark, tables_dir), before, after)


# ---- row filters and labels ----------------------------------------------------

def filter_period(spark: SparkSession, tables_dir: str, range_name="last_month", as_of="2025-12-15") -> DataFrame:
    """Billing rows of a named range (all line types) with their UTC day and raw cost."""
    raw = read_billing_raw(spark, table_path(tables_dir, "billing"))
    rows = filters.filter_period(raw, range_name, as_of)
    return rows.select("identity_line_item_id", F.to_date("line_item_usage_start_date").alias("usage_date"),
                       F.col("line_item_unblended_cost").alias("cost"))


def filter_usage(spark: SparkSession, tables_dir: str, excluded="adjustments") -> DataFrame:
    """Billing rows with usage-like line types, all dates, with their raw cost."""
    raw = read_billing_raw(spark, table_path(tables_dir, "billing"))
    return filters.filter_usage(raw, excluded).select(
        "identity_line_item_id", F.col("line_item_line_item_type").alias("line_item_type"),
        F.col("line_item_unblended_cost").alias("cost"))


def label_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_billing(spark, tables_dir)
    return b.select("identity_line_item_id", labels.service_raw().alias("service_raw")).select(
        "identity_line_item_id", "service_raw", labels.service_alias("service_raw").alias("service"),
        labels.short_label("service_raw").alias("short_label"))


def label_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_billing(spark, tables_dir)
    return b.select("identity_line_item_id", labels.location_label().alias("location"),
                    labels.region_code_label().alias("code"), labels.resource_region().alias("resource_region"))


def identify_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_billing(spark, tables_dir)
    key = res.resource_key()
    return b.select("identity_line_item_id", key.alias("resource_key"), res.short_id(key).alias("short_id"),
                    res.canonical_id().alias("canonical_id"))


def classify_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = (read_billing(spark, tables_dir).select(F.col("line_item_resource_id").alias("resource_id"))
           .where(F.col("resource_id").isNotNull()).distinct())
    return ids.select("resource_id", res.billing_type("resource_id").alias("billing_type"),
                      res.owner_type("resource_id").alias("owner_type"),
                      res.project_type("resource_id").alias("project_type"))


def resolve_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = read_billing(spark, tables_dir)
    return b.select("identity_line_item_id", tags.owner().alias("owner"), tags.project().alias("project"),
                    tags.chat_project().alias("chat_project"), tags.ou().alias("ou"),
                    tags.category().alias("category"))


def label_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.label_accounts(read_access(spark, tables_dir, "accounts"))


def visible_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.visible_accounts(read_access(spark, tables_dir, "accounts"),
                                   read_access(spark, tables_dir, "account_grants"),
                                   read_access(spark, tables_dir, "portal_users"))


def user_spend_overview(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """What the accounts that each portal user may see cost, and the service that costs most there."""
    return access.user_spend_overview(_usage(spark, tables_dir, start, end), read_access(spark, tables_dir, "accounts"),
                                      read_access(spark, tables_dir, "account_grants"), read_access(spark, tables_dir, "portal_users"))


# ---- ingest, stream, report ----------------------------------------------------

def billing_ingest(spark: SparkSession, tables_dir: str, output=None) -> DataFrame:
    """Validate and write billing partitioned by usage date; return the written table."""
    out = output or new_output_dir(spark, "billing_ingest")
    return ingest.ingest_billing(spark, table_path(tables_dir, "billing"), f"{out}/billing", f"{out}/quarantine")


def daily_cost_stream(spark: SparkSession, tables_dir: str, output=None) -> DataFrame:
    """Run the streaming daily-cost job over the billing files until caught up;
    return the maintained table."""
    out = output or new_output_dir(spark, "daily_cost_stream")
    source, pattern = stream.stream_source(spark, table_path(tables_dir, "billing"))
    query = stream.start_daily_cost_stream(spark, source, f"{out}/table", f"{out}/checkpoint", file_pattern=pattern)
    query.awaitTermination()
    return stream.read_daily_costs(spark, f"{out}/table")


def analysis_report(spark: SparkSession, tables_dir: str, start=START, end=END, account=None,
                    output=None) -> DataFrame:
    """Build and store all report sections; return one row per stored section."""
    work = new_output_dir(spark, "report_base")
    try:
        report = report_plan.analysis_report(spark, read_billing(spark, tables_dir), read_recommendations(spark, tables_dir),
                                             read_carbon(spark, tables_dir), Scope.of(start, end, account=account), work)
        stored = report_plan.write_report(report, output or new_output_dir(spark, "analysis_report"))
    finally:
        remove_own_folder(spark, work)
    return report_plan.report_index(spark, stored)


# ---- inventory -----------------------------------------------------------------

def resource_costs(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END) -> DataFrame:
    return inventory.resource_costs(read_billing(spark, tables_dir), service, start, end)


def attach_creation(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END) -> DataFrame:
    return inventory.attach_creation(resource_costs(spark, tables_dir, service, start, end),
                                     read_lifecycle(spark, tables_dir, "creation_map"))


def attach_deletion(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END) -> DataFrame:
    return inventory.attach_deletion(resource_costs(spark, tables_dir, service, start, end),
                                     read_lifecycle(spark, tables_dir, "deletion_map"))


def _billed_ids(spark, tables_dir, start, end) -> DataFrame:
    return inventory.billed_ids(read_billing(spark, tables_dir), start, end)


def audit_first_create(spark: SparkSession, tables_dir: str, start=START, end=END, as_of=AS_OF) -> DataFrame:
    return inventory.audit_first_create(_billed_ids(spark, tables_dir, start, end),
                                        read_lifecycle(spark, tables_dir, "audit_events"), as_of)


def audit_last_delete(spark: SparkSession, tables_dir: str, start=START, end=END, as_of=AS_OF) -> DataFrame:
    return inventory.audit_last_delete(_billed_ids(spark, tables_dir, start, end),
                                       read_lifecycle(spark, tables_dir, "audit_events"), as_of)


def lifecycle_with_fallback(spark: SparkSession, tables_dir: str, start=START, end=END, as_of=AS_OF) -> DataFrame:
    return inventory.lifecycle_with_fallback(_billed_ids(spark, tables_dir, start, end),
                                             read_lifecycle(spark, tables_dir, "creation_map"),
                                             read_lifecycle(spark, tables_dir, "audit_events"), as_of)


def deletion_with_fallback(spark: SparkSession, tables_dir: str, start=START, end=END, as_of=AS_OF) -> DataFrame:
    """Deletion facts per billed id: the deletion map first, the audit log for misses."""
    return inventory.deletion_with_fallback(_billed_ids(spark, tables_dir, start, end),
                                            read_lifecycle(spark, tables_dir, "deletion_map"),
                                            read_lifecycle(spark, tables_dir, "audit_events"), as_of)


def who_created(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    return inventory.who_created(_billed_ids(spark, tables_dir, start, end),
                                 read_lifecycle(spark, tables_dir, "creation_map"))


def normalize_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.normalize_lifecycle(read_lifecycle(spark, tables_dir, "creation_map"),
                                         read_lifecycle(spark, tables_dir, "deletion_map"))


def service_resource_inventory(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END,
                               as_of=AS_OF) -> DataFrame:
    return inventory.service_resource_inventory(read_billing(spark, tables_dir),
                                                read_lifecycle(spark, tables_dir, "creation_map"),
                                                read_lifecycle(spark, tables_dir, "deletion_map"),
                                                service, start, end, as_of)


def _inventory_with_deleter(spark, tables_dir, service, start, end, as_of) -> DataFrame:
    return inventory.inventory_with_deleter(read_billing(spark, tables_dir), read_lifecycle(spark, tables_dir, "creation_map"),
                                            read_lifecycle(spark, tables_dir, "deletion_map"), service, start, end, as_of)


def inventory_listing(spark: SparkSession, tables_dir: str, term="Session", status=None, region=None, sort="created",
                      service=SERVICE, start=START, end=END, as_of=AS_OF) -> DataFrame:
    """Find a service's resources by name, owner, creator or deleter, in order of cost, name or creation."""
    inv = _inventory_with_deleter(spark, tables_dir, service, start, end, as_of)
    return listing.inventory_listing(inv, term, status, region, sort)


def resource_inventory_merge(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END,
                             as_of=AS_OF) -> DataFrame:
    return inventory.resource_inventory_merge(service_resource_inventory(spark, tables_dir, service, start, end, as_of))


def search_inventory(spark: SparkSession, tables_dir: str, term="team", status=None, region=None, service=SERVICE,
                     start=START, end=END, as_of=AS_OF) -> DataFrame:
    merged = resource_inventory_merge(spark, tables_dir, service, start, end, as_of)
    return inventory.search_inventory(merged, term, status, region)


def inventory_summary(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END,
                      as_of=AS_OF) -> DataFrame:
    spent = spend.total_cost(_usage(spark, tables_dir, start, end).where(F.col("line_item_product_code") == service))
    return inventory.inventory_summary(resource_inventory_merge(spark, tables_dir, service, start, end, as_of), spent)


def resource_inventory_tags(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END) -> DataFrame:
    """Owner and project tags of each merged inventory resource."""
    return inventory.resource_inventory_tags(resource_costs(spark, tables_dir, service, start, end))


def lifecycle_map_build(spark: SparkSession, tables_dir: str, output=None) -> DataFrame:
    """Write the creation and deletion maps of the whole audit log; return both read back."""
    out = output or new_output_dir(spark, "lifecycle_maps")
    events = materialize(spark, inventory.lifecycle_events(read_lifecycle(spark, tables_dir, "audit_events")), "lifecycle_events")
    paths = {"create": f"{out}/creation_map", "delete": f"{out}/deletion_map"}
    for kind, path in paths.items():
        events.where(F.col("kind") == kind).write.parquet(path)
    return spark.read.schema(events.schema).parquet(*paths.values())


def lifecycle_map_update(spark: SparkSession, tables_dir: str, since="2025-12-01", previous=None, output=None) -> DataFrame:
    """Bring the creation and deletion maps up to date with audit events delivered since a date.

    Writes both maps to ``output`` and returns them. Given the ``previous``
    output, the update goes on from there and reads new delivery dates only.
    """
    audit = read_lifecycle(spark, tables_dir, "audit_events")
    if previous:
        stored, audit = lifecycle_maps.read_maps(spark, previous), lifecycle_maps.pending_events(spark, audit, previous)
    else:
        stored = lifecycle_maps.stored_events(read_lifecycle(spark, tables_dir, "creation_map"), read_lifecycle(spark, tables_dir, "deletion_map"))
        audit = audit.where(F.concat_ws("-", "year", "month", "day") >= since)
    return lifecycle_maps.update_maps(spark, stored, audit, output or new_output_dir(spark, "lifecycle_maps"), since, previous)


def inventory_type_counts(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END,
                          as_of=AS_OF) -> DataFrame:
    """Count and cost per resource type of the merged inventory."""
    return inventory.inventory_type_counts(resource_inventory_merge(spark, tables_dir, service, start, end, as_of))


def inventory_csv_export(spark: SparkSession, tables_dir: str, service=SERVICE, start=START, end=END, as_of=AS_OF,
                         output=None) -> DataFrame:
    """Write the service inventory as one CSV with a header; return it read back."""
    inv = _inventory_with_deleter(spark, tables_dir, service, start, end, as_of)
    return exports.export_inventory(spark, inv, output or new_output_dir(spark, "inventory_csv_export"))


# ---- recommendations -------------------------------------------------------------

def latest_snapshot(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    snap = rec_ops.latest_snapshot(read_recommendations(spark, tables_dir), account)
    return snap.select("recommendation_id", "date", "account_id", "action_type", "implementation_effort",
                       "last_refresh_timestamp")


def _latest(spark, tables_dir, account=None) -> DataFrame:
    return rec_ops.latest_recommendations(rec_ops.latest_snapshot(read_recommendations(spark, tables_dir), account))


def latest_recommendations(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return _latest(spark, tables_dir, account).select("recommendation_id", "account_id", "action_type",
                                                      "implementation_effort", "last_refresh")


def recommendation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each recommendation appeared and was last seen, and how its savings changed."""
    return rec_ops.recommendation_history(read_recommendations(spark, tables_dir))


def shape_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec_ops.shape_recommendations(read_recommendations(spark, tables_dir))


def recommendation_tags(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return rec_ops.recommendation_tags(_latest(spark, tables_dir, account))


def classify_recommendations(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return rec_ops.classify_recommendations(_latest(spark, tables_dir, account))


def recommendation_details(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return rec_ops.recommendation_details(_latest(spark, tables_dir, account))


def volume_upgrades(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return rec_ops.volume_upgrades(_latest(spark, tables_dir, account))


def filter_recommendations(spark: SparkSession, tables_dir: str, account=None, severity=None) -> DataFrame:
    return rec_ops.filter_recommendations(_latest(spark, tables_dir, account), severity).select(
        "recommendation_id", "account_id", "action_type", "implementation_effort", "current_resource_type")


def recommendations_feed(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return rec_ops.recommendations_feed(read_recommendations(spark, tables_dir), account)


def savings_action_list(spark: SparkSession, tables_dir: str, start=START, end=END) -> DataFrame:
    """Each current recommendation with what its resource cost and whom to ask about it."""
    return rec_ops.savings_action_list(read_recommendations(spark, tables_dir), _usage(spark, tables_dir, start, end))


def realised_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What recommendations that disappeared really saved, beside what they promised."""
    return rec_ops.realised_savings(read_recommendations(spark, tables_dir), filters.filter_usage(read_billing(spark, tables_dir)))


def savings_summary(spark: SparkSession, tables_dir: str, account=None, severity=None) -> DataFrame:
    return rec_ops.savings_summary(recommendations_feed(spark, tables_dir, account), severity)


def top_recommendations(spark: SparkSession, tables_dir: str, account=None, k=10) -> DataFrame:
    return rec_ops.top_recommendations(rec_ops.latest_snapshot(read_recommendations(spark, tables_dir), account), k)


def recommendations_csv_export(spark: SparkSession, tables_dir: str, client="acme", as_of=AS_OF,
                               output=None) -> DataFrame:
    """Write the client's allow-listed recommendations under client/YYYYMM; return the file read back."""
    rows = rec_ops.export_rows(read_recommendations(spark, tables_dir))
    root = output or new_output_dir(spark, "recommendations_csv_export")
    return exports.export_recommendations(spark, rows, root, client, as_of)


# ---- carbon ----------------------------------------------------------------------

def carbon_by_region(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return carbon_ops.carbon_by_region(read_carbon(spark, tables_dir), account)


def carbon_by_region_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carbon_ops.carbon_by_region_chat(read_carbon(spark, tables_dir))


def carbon_levels(spark: SparkSession, tables_dir: str, account=None) -> DataFrame:
    return carbon_ops.carbon_levels(carbon_by_region(spark, tables_dir, account))


def carbon_by_project(spark: SparkSession, tables_dir: str, start=HISTORY_START, end=END) -> DataFrame:
    """Each project's monthly emissions, spread over the projects that paid for an account's products."""
    return chargeback.carbon_by_project(read_carbon(spark, tables_dir), _usage(spark, tables_dir, start, end))
