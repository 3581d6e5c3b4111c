"""Hand-computed edge cases for the billing operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.operators import allocation, filters, spend, trends
from spendlens.scope import Scope, resolve_range
from spendlens.sources import schemas
from spendlens.sources.tables import conform_billing
from tests.rows import billing, day, raw_billing

DEC = Scope.of("2025-12-01", "2025-12-31")


def test_period_includes_last_second_and_drops_next_midnight(spark):
    b = billing(spark, [{"line_item_usage_start_date": dt.datetime(2025, 12, 31, 23, 59, 59)},
                        {"line_item_usage_start_date": dt.datetime(2026, 1, 1, 0, 0, 0)}])
    assert filters.filter_dates(b, "2025-12-01", "2025-12-31").count() == 1


def test_named_ranges():
    assert resolve_range("last_month", "2025-12-15") == (dt.date(2025, 11, 1), dt.date(2025, 11, 30))
    assert resolve_range("month_to_date", "2025-12-15") == (dt.date(2025, 12, 1), dt.date(2025, 12, 15))
    assert resolve_range("last_7_days", "2025-12-15") == (dt.date(2025, 12, 9), dt.date(2025, 12, 15))
    assert resolve_range("days_30", "2025-12-15") == (dt.date(2025, 11, 15), dt.date(2025, 12, 15))
    assert resolve_range("months_back_3", "2025-12-15") == (dt.date(2025, 9, 1), dt.date(2025, 12, 15))
    assert resolve_range("2025-02", "2025-12-15") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert resolve_range("year_to_date", "2025-12-15") == (dt.date(2025, 1, 1), dt.date(2025, 12, 15))
    assert resolve_range("last_month", "2025-01-10") == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))
    for bad in ("yesterday", "days_5", "2025-13"):
        try:
            resolve_range(bad, "2025-12-15")
        except ValueError:
            continue
        raise AssertionError(bad)
    try:
        resolve_range("today", "2025-12-32")
    except ValueError:
        pass
    else:
        raise AssertionError("invalid as-of date accepted")


def test_line_type_lists(spark):
    b = billing(spark, [{"line_item_line_item_type": t} for t in ("Usage", "Fee", "Tax", "EdpDiscount", None)])
    dash = sorted(r[0] for r in filters.filter_usage(b, "adjustments").select("line_item_line_item_type").collect())
    chat = sorted(r[0] for r in filters.filter_usage(b, "chat").select("line_item_line_item_type").collect())
    assert dash == ["Fee", "Usage"]
    assert chat == ["EdpDiscount", "Fee", "Usage"]


def test_missing_tag_column_conforms(spark):
    raw = raw_billing(spark, [{}, {"line_item_resource_id": None}]).drop("resource_tags", "line_item_usage_account_name")
    b = conform_billing(raw)
    assert b.schema["resource_tags"].dataType == schemas.STR_MAP
    assert {r.has_tags for r in b.collect()} == {False}
    u = filters.usage_rows(b, DEC)
    owners = allocation.cost_by_owner(u).collect()
    assert [(r.owner, r.resource_count) for r in owners] == [("Unknown", 2)]
    assert {r.project for r in allocation.infer_projects(u).collect()} == {"<UNMAPPED>"}
    assert spend.cost_by_account(u).collect()[0].account_name is None


def test_empty_input_gives_zero_rows(spark):
    u = filters.usage_rows(billing(spark, [{}]), Scope.of("2024-01-01", "2024-01-31"))
    assert spend.total_cost(u).collect()[0].total_cost == Decimal("0.00")
    k = spend.summary_kpis(u).collect()[0]
    assert k.total_cost == 0 and k.active_accounts == 0
    assert (k.top_service, k.top_region, k.top_account) == ("N/A", "N/A", "N/A")
    assert k.support_pct == 0.0


def test_account_ids_keep_leading_zeros(spark):
    u = filters.usage_rows(billing(spark, [{"line_item_usage_account_id": "000000000001"}]), DEC)
    assert spend.cost_by_account(u).collect()[0].account_id == "000000000001"


def test_rounded_cents_per_row_versus_daily_rounding(spark):
    u = filters.usage_rows(billing(spark, [{"line_item_unblended_cost": 0.004}] * 3), DEC)
    assert trends.daily_cost_trend(u).collect()[0].cost == Decimal("0.00")
    assert trends.daily_total(u).collect()[0].daily_cost == Decimal("0.01")


def test_global_locations_fold(spark):
    rows = [{"product_location": loc} for loc in (None, " ", "Any", "(any)", "unknown")]
    out = spend.cost_by_region(filters.usage_rows(billing(spark, rows), DEC)).collect()
    assert [(r.region, r.total_cost) for r in out] == [("Global", Decimal("5"))]


def _proj(p):
    return {"user:Project": p} if p else None


def test_inferred_project_takes_dominant_tag(spark):
    rows = [{"line_item_unblended_cost": 10.0, "resource_tags": _proj("X")},
            {"line_item_unblended_cost": 3.0, "resource_tags": _proj("Y")},
            {"line_item_unblended_cost": 5.0, "resource_tags": None}]
    u = filters.usage_rows(billing(spark, rows), DEC)
    got = {r.project: r.total_cost for r in allocation.cost_by_project(u).collect()}
    assert got == {"X": Decimal("15"), "Y": Decimal("3")}
    inferred = {r.source for r in allocation.infer_projects(u).collect()}
    assert inferred == {"tag", "inferred"}


def test_dominant_project_breaks_cost_tie_by_rows(spark):
    rows = [{"line_item_unblended_cost": 10.0, "resource_tags": _proj("X")},
            {"line_item_unblended_cost": 5.0, "resource_tags": _proj("Y")},
            {"line_item_unblended_cost": 5.0, "resource_tags": _proj("Y")}]
    out = allocation.dominant_project(filters.usage_rows(billing(spark, rows), DEC)).collect()
    assert [(r.project, r.project_rows) for r in out] == [("Y", 2)]


def test_project_inference_conserves_cost(spark):
    rows = ([{"line_item_unblended_cost": 1.0, "resource_tags": _proj("X")}] * 3
            + [{"line_item_unblended_cost": 2.0}] * 20
            + [{"line_item_unblended_cost": 4.0, "line_item_resource_id": "vol-9"}] * 2)
    u = filters.usage_rows(billing(spark, rows), DEC)
    out = allocation.infer_projects(u).collect()
    assert len(out) == 25 and sum(r.cost for r in out) == Decimal("51")


def test_weekly_runs_count_observed_days(spark):
    days = [1, 2, 3, 10, 11, 12, 13, 14]
    u = filters.usage_rows(billing(spark, [{"line_item_usage_start_date": day(d, 1)} for d in days]),
                           Scope.of("2025-01-01", "2025-01-31"))
    weeks = trends.weekly_cost_by_service(trends.daily_cost_by_service(u)).orderBy("week_start").collect()
    assert [(w.week_start.day, w.week_end.day, w.cost) for w in weeks] == [(1, 13, Decimal("7")), (14, 14, Decimal("1"))]


def _anomaly(spark, rows):
    u = filters.usage_rows(billing(spark, rows), Scope.of("2025-12-17", "2025-12-31"), "chat")
    return trends.cost_anomalies(u, "2025-12-31").collect()


def test_flat_spend_is_not_an_anomaly(spark):
    rows = [{"line_item_usage_start_date": day(d), "line_item_unblended_cost": 7.0} for d in range(17, 32)]
    assert _anomaly(spark, rows) == []


def test_new_spend_is_an_anomaly_without_percentage(spark):
    out = _anomaly(spark, [{"line_item_usage_start_date": day(31), "line_item_unblended_cost": 14.0}])
    assert [(r.recent_avg, r.prior_avg, r.daily_increase, r.pct) for r in out] == [(2.0, 0.0, 2.0, None)]


def test_resource_days_add_daily_counts(spark):
    rows = [{"line_item_usage_start_date": day(d)} for d in (1, 2, 3)]
    out = trends.service_resource_trends(filters.usage_rows(billing(spark, rows), DEC)).collect()
    assert out[0].resource_days == 3 and len(out[0].daily_costs) == 3


def test_rollup_total_includes_dropped_groups(spark):
    rows = [{"line_item_product_code": "A", "line_item_unblended_cost": 5.0},
            {"line_item_product_code": "B", "line_item_unblended_cost": 0.01}]
    out = spend.service_rollup(filters.usage_rows(billing(spark, rows), DEC, "chat")).collect()
    assert sorted((r.service, r.total_cost, r.is_total) for r in out) == [
        ("A", Decimal("5.00"), False), ("TOTAL", Decimal("5.01"), True)]


def test_top_resources_null_and_empty_ids(spark):
    rows = [{"line_item_resource_id": None}, {"line_item_resource_id": ""}]
    out = spend.top_resources(filters.usage_rows(billing(spark, rows), DEC)).collect()
    assert [r.resource_key for r in out] == ["li-0"]




def test_last_change_rules(spark):
    df = spark.createDataFrame([("a", [0, 5]), ("b", [0, 0]), ("c", [4, 2]), ("d", [3])],
                               "service string, daily_costs array<int>")
    out = {r.service: r.change_pct for r in trends.service_last_change(df).collect()}
    assert out == {"a": 100.0, "b": 0.0, "c": -50.0, "d": 0.0}


def test_day_over_day_and_month_progress(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 1), Decimal("4")), (dt.date(2025, 12, 3), Decimal("5"))],
                               "usage_date date, cost decimal(38,2)")
    r = trends.day_over_day(df, "2025-12-15").collect()[0]
    assert (r.last_day.day, r.prev_day.day, r.change_pct, r.month_progress) == (3, 1, 25.0, 48)
    one = trends.day_over_day(df.limit(1).where(F.col("usage_date") == dt.date(2025, 12, 1)), "2025-12-31").collect()[0]
    assert one.prev_day is None and one.change_pct is None and one.month_progress == 100


def test_no_owner_tags_gives_no_owner_rows(spark):
    u = filters.usage_rows(billing(spark, [{"resource_tags": {"user:Project": "x"}}]), DEC)
    assert allocation.cost_by_owner(u).count() == 0


def test_rank_and_share_whole_percent(spark):
    from spendlens.operators import listing
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "owner string, total_cost double")
    out = {r.owner: (r.rank, r.share_pct) for r in listing.rank_and_share(df, "total_cost", "owner",
                                                                          whole_percent=True).collect()}
    assert out == {"b": (1, 67.0), "a": (2, 33.0)}
    top = listing.sort_rows(df, "cost", "total_cost", k=1).collect()
    assert [r.owner for r in top] == ["b"]
