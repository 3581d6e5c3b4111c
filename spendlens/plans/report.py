"""The full cost analysis for one scope, built over a single scan of billing.

The scoped usage rows are narrowed once (map columns cut down to the keys the
sections read) and written as a Parquet table into the shared work folder, and
so is their summary per day, account, service and place. Most sections read the
small summary; those about resources, owners and projects read the rows. A lost
executor recomputes from these tables, not from the source. The sections are
independent jobs and are written concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions import tags
from spendlens.operators import allocation, carbon as carbon_ops, categories, filters, recommendations as rec_ops
from spendlens.operators import spend, trends
from spendlens.scope import Scope
from spendlens.session import materialize, new_output_dir

PRODUCT_KEYS = ["product_name"]
TAG_KEYS = tags.OWNER_KEYS + [tags.PROJECT_KEY, "user_project"]
CATEGORY_KEYS = [tags.OU_KEY, tags.CATEGORY_KEY]

BASE_COLUMNS = ["identity_line_item_id", "line_item_usage_start_date", "usage_date", "line_item_usage_account_id",
                "line_item_usage_account_name", "line_item_line_item_type", "line_item_product_code",
                "line_item_resource_id", "line_item_usage_type", "line_item_availability_zone",
                "line_item_unblended_cost", "bill_billing_entity", "product_location", "product_region_code",
                "product", "resource_tags", "cost_category", "has_tags"]


def _keep_keys(column: str, keys: list[str]) -> F.Column:
    allowed = F.array(*[F.lit(k) for k in keys])
    return F.map_filter(F.col(column), lambda k, _v: F.array_contains(allowed, k)).alias(column)


def report_base(b: DataFrame, scope: Scope) -> DataFrame:
    """Usage rows of the scope's period (all accounts), narrowed."""
    u = filters.usage_rows(b, scope, "adjustments", by_account=False)
    cols = [c for c in BASE_COLUMNS if c not in ("product", "resource_tags", "cost_category")]
    return u.select(*cols, _keep_keys("product", PRODUCT_KEYS), _keep_keys("resource_tags", TAG_KEYS),
                    _keep_keys("cost_category", CATEGORY_KEYS))


def analysis_report(spark: SparkSession, b: DataFrame, recs: DataFrame, carbon: DataFrame,
                    scope: Scope, work: str | None = None) -> dict[str, DataFrame]:
    """The report's sections: spend, services, regions, owners, service trends,
    projects, recommendations, daily trend, daily by service, weekly, top
    resources, carbon, headline figures and, for an organization scope without
    a target account, accounts, daily accounts, and the units' and categories'
    views and daily series.

    The tables that sections read lie in ``work``, which may go once they are stored.
    """
    work = work or new_output_dir(spark, "report_base")
    base = materialize(spark, report_base(b, scope), "report_base", f"{work}/rows")
    summary = materialize(spark, spend.summarize_usage(base), "report_base", f"{work}/summary")
    rows, sums = (filters.filter_account(df, scope.account) for df in (base, summary))
    daily = materialize(spark, trends.daily_cost_by_service(sums), "report_base", f"{work}/daily")
    report = {
        "total_cost": spend.total_cost(sums),
        "cost_by_service": spend.cost_by_service(sums, limit=None),
        "cost_by_region": spend.cost_by_region(sums),
        "cost_by_owner": allocation.cost_by_owner(rows, limit=None),
        "service_resource_trends": trends.service_resource_trends(rows),
        "cost_by_project": allocation.cost_by_project(rows, limit=None),
        "recommendations": rec_ops.recommendations_feed(recs, scope.account),
        "daily_cost_trend": trends.daily_cost_trend(rows),
        "daily_cost_by_service": daily,
        "weekly_cost_by_service": trends.weekly_cost_by_service(daily),
        "top_resources": spend.top_resources(rows),
        "carbon_by_region": carbon_ops.carbon_by_region(carbon, scope.account),
        "summary_kpis": spend.summary_kpis(sums),
    }
    if not scope.account:
        report.update({
            "cost_by_account": spend.cost_by_account(sums),
            "daily_cost_by_account": trends.daily_cost_by_account(sums),
            "ou_drilldown": categories.ou_drilldown(sums),
            "ou_daily": categories.group_daily(sums, "ou"),
            "category_drilldown": categories.category_drilldown(sums),
            "category_daily": categories.group_daily(sums, "category"),
        })
    return report


def write_report(report: dict[str, DataFrame], path: str, parallel: int = 6) -> dict[str, str]:
    """Store each section as Parquet under ``path/<section>``; return the locations.

    Sections are independent Spark jobs over the same materialized base, so
    they are submitted from several threads and run side by side.
    """
    targets = {name: f"{path.rstrip('/')}/{name}" for name in report}

    def write(name: str) -> None:
        report[name].write.mode("overwrite").parquet(targets[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, report))
    return targets


def report_index(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """One row per stored section with its row count, read from the written files."""
    frames = [spark.read.parquet(p).agg(F.lit(n).alias("section"), F.count(F.lit(1)).alias("rows"),
                                        F.lit(p).alias("path")) for n, p in sorted(locations.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
