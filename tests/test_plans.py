"""Physical-plan properties the jobs are designed to keep at scale."""

import math

import pytest
from pyspark.sql import functions as F

from spendlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", ["attach_creation", "attach_deletion", "service_resource_inventory",
                                  "audit_first_create", "audit_last_delete", "lifecycle_with_fallback",
                                  "infer_projects", "cost_by_project", "who_created"])
def test_lookups_are_equi_joins(spark, sample, name):
    text = plan(getattr(jobs, name)(spark, sample))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["total_cost", "cost_by_service", "resource_costs", "daily_cost_by_service"])
def test_date_range_reaches_the_scan(spark, sample, name):
    text = plan(getattr(jobs, name)(spark, sample))
    assert "PushedFilters: [IsNotNull(line_item_usage_start_date), GreaterThanOrEqual(line_item_usage_start_date" in text


def test_scan_reads_only_needed_columns(spark, sample):
    text = plan(jobs.total_cost(spark, sample))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "resource_tags" not in schema and "product:" not in schema


@pytest.mark.parametrize("name", ["summary_kpis", "cost_by_owner", "service_resource_trends", "recommendations_feed",
                                  "recommendation_tags", "inventory_csv_export"])
def test_no_python_evaluation(spark, sample, name):
    df = getattr(jobs, name)(spark, sample)
    text = plan(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_breakdowns_reconcile(spark, data_root):
    out = jobs.breakdown_reconciliation(spark, str(data_root / "sf0.01")).collect()
    assert {r.breakdown for r in out} == {"service", "region", "account", "ou", "project"}
    assert all(r.difference == 0 for r in out)


def test_weekly_sums_equal_daily_sums(spark, data_root):
    d = str(data_root / "sf0.01")
    weekly = jobs.weekly_cost_by_service(spark, d).agg(F.sum("cost")).collect()[0][0]
    daily = jobs.daily_cost_by_service(spark, d).agg(F.sum("cost")).collect()[0][0]
    assert weekly == daily


def test_repartitioning_changes_nothing(spark, data_root):
    d = str(data_root / "sf0.01")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(tuple(r) for r in jobs.cost_by_project(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    b = sorted(tuple(r) for r in jobs.cost_by_project(spark, d).collect())
    assert a == b


def test_ingested_table_prunes_date_partitions(spark, data_root, scratch):
    from spendlens.sources import ingest
    from spendlens.sources.tables import conform_billing
    from spendlens.operators import filters, spend
    from spendlens.scope import Scope
    table = f"{scratch}/billing"
    ingest.ingest_billing(spark, str(data_root / "sf0.001" / "billing.parquet"), table, f"{scratch}/q")
    b = conform_billing(spark.read.parquet(table))
    u = filters.usage_rows(b, Scope.of("2025-12-01", "2025-12-31"))
    text = plan(spend.total_cost(u))
    assert "PartitionFilters: [isnotnull(usage_date" in text and "2025-12-01" in text.split("PartitionFilters")[1]
    direct = jobs.total_cost(spark, str(data_root / "sf0.001")).collect()
    assert spend.total_cost(u).collect() == direct


def test_report_sections_read_the_materialized_base(spark, data_root):
    from spendlens.plans import report
    from spendlens.scope import Scope
    from spendlens.sources.tables import read_billing, read_carbon, read_recommendations
    d = str(data_root / "sf0.001")
    sections = report.analysis_report(spark, read_billing(spark, d), read_recommendations(spark, d),
                                      read_carbon(spark, d), Scope.of("2025-12-01", "2025-12-31"))
    assert len(sections) == 19 and {"ou_daily", "category_daily"} < set(sections)
    for name, df in sections.items():
        text = plan(df)
        assert "billing.parquet" not in text, name
    assert "report_base" in plan(sections["total_cost"])


def test_report_matches_the_single_jobs_and_removes_its_base(spark, data_root, scratch):
    d = str(data_root / "sf0.01")
    index = {r.section: r for r in jobs.analysis_report(spark, d, output=scratch).collect()}
    for name in ("total_cost", "summary_kpis", "cost_by_region", "cost_by_account", "daily_cost_by_service", "daily_cost_by_account",
                 "ou_daily", "category_daily", "ou_drilldown", "category_drilldown", "top_resources", "daily_cost_trend"):
        options = {"start": jobs.START} if name.startswith("daily_cost_by") else {}
        stored = spark.read.parquet(index[name].path)
        alone = getattr(jobs, name)(spark, d, **options)
        assert stored.columns == alone.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, alone.collect())), name


@pytest.mark.parametrize("name", ["ou_drilldown", "category_drilldown", "weekly_cost_by_service", "monthly_cost_by_service",
                                  "dense_daily_service_series", "service_resource_trends"])
def test_views_read_billing_once(spark, sample, name):
    # What is left to run reads the small table written from the one scan.
    assert "billing.parquet" not in plan(getattr(jobs, name)(spark, sample))


WRITERS = {"billing_ingest", "daily_cost_stream", "analysis_report", "member_csv_export", "inventory_csv_export",
           "recommendations_csv_export", "lifecycle_map_update"}
REDUCERS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "GlobalLimit",
            "CollectLimit", "LocalLimit")


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def _global_windows_over_scans(text: str) -> list[str]:
    """Windows without a partition spec (printed with two bracket groups instead
    of three) whose input reaches a file scan with no aggregate or limit in
    between, walking the plan's indented tree."""
    lines = text.splitlines()
    bad = []
    for i, line in enumerate(lines):
        stripped = line.lstrip(" :+-")
        if not stripped.startswith("Window [") or _bracket_groups(stripped) != 2:
            continue
        indent = len(line) - len(stripped)
        for child in lines[i + 1:]:
            c = child.lstrip(" :+-")
            if len(child) - len(c) <= indent:
                break
            if c.startswith(REDUCERS):
                break
            if c.startswith("FileScan") or c.startswith("Scan "):
                bad.append(stripped[:120])
                break
    return bad


def test_no_global_window_over_line_items(spark, sample):
    import inspect
    names = [n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__
             and not n.startswith("_") and n not in WRITERS]
    offenders = {}
    for name in names:
        found = _global_windows_over_scans(plan(getattr(jobs, name)(spark, sample)))
        if found:
            offenders[name] = found
    assert not offenders, offenders
