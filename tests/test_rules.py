"""Rules checked on small made-up rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spendlens.operators import allocation, checks, filters, inventory, recommendations, spend, trends
from spendlens.plans import report
from spendlens.scope import Scope
from spendlens.sources import ingest
from spendlens.sources.tables import conform_billing, read_billing
from tests.rows import billing, day, raw_billing

DEC = Scope.of("2025-12-01", "2025-12-31")


def usage(spark, rows):
    return filters.usage_rows(billing(spark, rows), DEC)


def test_files_with_and_without_tags_are_one_table(spark, scratch):
    tagged = raw_billing(spark, [{"resource_tags": {"user_owner": "ann"}}])
    tagged.write.parquet(f"{scratch}/billing.parquet/b")
    raw_billing(spark, [{}]).drop("resource_tags").write.parquet(f"{scratch}/billing.parquet/a")
    for part in ("a", "b"):
        spark.read.parquet(f"{scratch}/billing.parquet/{part}").write.mode("append").parquet(f"{scratch}/all/billing.parquet")
    owners = spend.top_owners(filters.usage_rows(read_billing(spark, f"{scratch}/all"), DEC)).collect()
    assert {r[0] for r in owners} >= {"ann"} and len(owners) == 2
    out = ingest.ingest_billing(spark, f"{scratch}/all/billing.parquet", f"{scratch}/out", f"{scratch}/bad")
    assert out.where("resource_tags is not null").count() == 1


def test_decimal_and_text_costs(spark, scratch):
    exact = raw_billing(spark, [{}]).withColumn("line_item_unblended_cost", F.lit("12345678.1234567891").cast("decimal(28,10)"))
    assert conform_billing(exact).first().line_item_unblended_cost == Decimal("12345678.1234567891")
    exact.write.parquet(f"{scratch}/in")
    assert ingest.ingest_billing(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/bad").first().line_item_unblended_cost == Decimal("12345678.1234567891")
    text = raw_billing(spark, [{}, {}]).withColumn("line_item_unblended_cost", F.when(F.col("identity_line_item_id") == "li-0", "n/a").otherwise("2.5"))
    assert sorted(r[0] or 0 for r in conform_billing(text).select("line_item_unblended_cost").collect()) == [0, Decimal("2.5")]


def test_more_than_500_owners_and_projects(spark):
    rows = [{"resource_tags": {"user_owner": f"o{i}", "user:Project": f"p{i}"}, "line_item_resource_id": f"i-{i}"} for i in range(510)]
    u = usage(spark, rows)
    assert allocation.cost_by_owner(u, limit=None).count() == 510 and allocation.cost_by_owner(u).count() == 500
    assert allocation.cost_by_project(u, limit=None).count() == 510


def test_trend_statistics_of_an_empty_period(spark):
    u = usage(spark, [{"line_item_usage_start_date": day(1, 11)}])
    found = trends.trend_statistics(trends.service_resource_trends(u), trends.daily_cost_by_service(u)).collect()
    assert len(found) == 1 and found[0].services == 0 and found[0].costliest_service is None


def test_anomaly_threshold_is_exact(spark):
    rows = [{"line_item_usage_start_date": day(28), "line_item_unblended_cost": 13.0},
            {"line_item_usage_start_date": day(20), "line_item_unblended_cost": 9.9999999}]
    assert trends.cost_anomalies(usage(spark, rows), "2025-12-31").count() == 1


def test_reconciliation_fails_whatever_columns_are_read(spark, monkeypatch):
    u = usage(spark, [{}])
    assert checks.breakdown_reconciliation(u).select("breakdown").count() == 5
    monkeypatch.setattr(checks, "attributed_groups", lambda _: spark.sql("select 'p' project, cast(9 as decimal(38,10)) cost"))
    with pytest.raises(Exception, match="does not reconcile"):
        checks.breakdown_reconciliation(u).select("breakdown").collect()


def test_report_of_an_export_without_tags_has_owners(spark):
    b = conform_billing(raw_billing(spark, [{}]).drop("resource_tags"))
    owners = allocation.cost_by_owner(report.report_base(b, DEC)).collect()
    assert [r.owner for r in owners] == ["Unknown"]


def test_regions_and_top_resources(spark):
    rows = [{"product_location": "Any", "line_item_unblended_cost": 3.0, "line_item_resource_id": "vol-1"}, {"product_location": None, "line_item_unblended_cost": 1.0},
            {"line_item_unblended_cost": 6.0, "line_item_resource_id": "arn:aws:ec2:us-east-2:1:natgateway/nat-1"}]
    u = usage(spark, rows)
    ranked = spend.region_rank_share(spend.cost_by_region(u), spend.total_cost(u)).collect()
    assert [(r.rank, r.region, r.share_pct) for r in ranked] == [(1, "US East (Ohio)", 60.0), (2, "Global", 40.0)]
    assert [r[2] for r in spend.top_regions(spend.cost_by_region(u)).collect()] == [6, 4]
    assert spend.top_resources(u).count() == 3


def test_invoice_parts_add_up(spark):
    rows = [{"line_item_line_item_type": t, "line_item_unblended_cost": c} for t, c in (
        ("Usage", 10.0), ("Tax", 2.0), ("Credit", -1.0), ("Refund", -3.0), ("SppDiscount", -0.5), (None, 0.25))]
    rows.append({"line_item_usage_start_date": day(30, 11), "line_item_unblended_cost": 4.0})
    r = spend.invoice_bridge(billing(spark, rows)).first()
    assert (r.usage_cost, r.late_cost, r.tax, r.credits, r.refunds, r.discounts, r.untyped, r.invoice_total) == tuple(
        Decimal(x) for x in ("14", "4", "2", "-1", "-3", "-0.5", "0.25", "11.75"))


def test_recommendation_detail_shapes(spark):
    details = ['{}', '{"cost": {}, "ebsVolume": {"configuration": {"storage": {"type": "gp3", "sizeInGb": 8}}}}',
               '{"ec2ReservedInstances": {"configuration": {"numberOfInstancesToPurchase": 2, "term": "OneYear"}}}',
               '{"table": {"configuration": {"note": "' + "n" * 300 + '"}}}', "{broken"]
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(details)], "recommendation_id string, recommended_resource_details string")
    found = {r.recommendation_id: r.summary for r in recommendations.recommendation_details(df).collect()}
    assert found["0"] is None and found["4"] is None
    assert found["1"] == "gp3 · 8 GiB" and found["2"] == "2 · OneYear" and "n" * 300 in found["3"]


def test_unknown_recommendation_shapes_are_readable(spark):
    lines = {
        '{"fn": {"configuration": {"compute": {"size": 256, "arch": "arm"}, "on": true, "none": null, "list": [1, {"a": 2}]}}}':
            'size: 256 · arch: arm · on: true · list: [1,{"a":2}]',
        '{"b": 1, "a": {"x": {"deep": 2}}, "c": 3, "d": 4, "e": 5, "f": 6, "g": 7}': 'b: 1 · x: {"deep":2} · c: 3 · d: 4 · e: 5 · f: 6',
        '{"ebsVolume": {"size": 5}}': "size: 5", '{"ec2Instance": {"region": "eu", "configuration": {"instance": {"type": "t3"}}}}': "t3 · eu",
        '{"b": 1, "a": ': None, "[1, 2]": None, "7": None, "": None, '{"x": {}}': None}
    df = spark.createDataFrame([(d, d) for d in lines] + [(None, None)], "recommendation_id string, recommended_resource_details string")
    found = {r.recommendation_id: r.summary for r in recommendations.recommendation_details(df).collect()}
    assert found == lines | {None: None}


def test_tags_come_from_the_cheapest_member_that_has_them(spark):
    costs = spark.createDataFrame([("arn:aws:ec2:r:1:volume/vol-1", Decimal(1), "low", None), ("vol-1", Decimal(5), "high", "p"), ("vol-2", Decimal(1), "", None)],
                                  "resource_id string, cost decimal(38,10), owner_tag string, project_tag string")
    found = {(r.tag_key, r.tag_value) for r in inventory.resource_inventory_tags(costs).collect()}
    assert found == {("user_owner", "low"), ("user_project", "p")}


def test_lifecycle_events(spark):
    at = dt.datetime
    rows = [("arn:aws:ec2:r:1:instance/I-1", None, "RunInstances", at(2025, 1, 2), "b", "1"), (None, " i-1 ", "CreateX", at(2025, 1, 2), "a", None),
            (None, "i-1", "TerminateInstances", at(2025, 2, 1), "c", "2"), (None, "i-1", "DeleteTags", at(2025, 3, 1), "c", "2"), (None, "i-1", "StartInstances", at(2024, 1, 1), "c", "2")]
    audit = spark.createDataFrame(rows, "resource_arn string, resource_short string, eventname string, eventtime_parsed timestamp, useridentity_arn string, sourceipaddress string")
    found = {r.kind: (r.resource_key, r.event_time, r.actor_arn) for r in inventory.lifecycle_events(audit).collect()}
    assert found == {"create": ("i-1", at(2025, 1, 2), "a"), "delete": ("i-1", at(2025, 2, 1), "c")}
