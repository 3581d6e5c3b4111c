"""Hand-computed cases for the inventory, recommendation, carbon and access operators.

Account numbers, ARNs, user names, addresses and tag texts here are made up
for the tests.
"""

import datetime as dt
from decimal import Decimal

from spendlens.operators import access, carbon, inventory, recommendations as recs
from spendlens.functions import resources
from spendlens.sources import schemas
from tests.rows import billing, day

T0 = dt.datetime(2025, 11, 1, 8)


def _cmap(spark, rows):
    full = [dict({"resource_arn": None, "resource_short": None, "first_create": None, "sample_creator_arn": None,
                  "sample_creator_username": None, "sample_creator_ip": None, "year": "2025", "month": "12",
                  "day": "01"}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.CREATION_MAP.fields) for r in full],
                                 schemas.CREATION_MAP)


def _dmap(spark, rows):
    full = [dict({"resource_arn": None, "resource_short": None, "last_delete": None, "sample_deleter_arn": None,
                  "sample_deleter_username": None, "sample_deleter_ip": None, "year": "2025", "month": "12",
                  "day": "01"}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in schemas.DELETION_MAP.fields) for r in full],
                                 schemas.DELETION_MAP)


def test_ids_of_an_arn(spark):
    arn = "arn:aws:rds:us-east-2:000000000001:db:db-6"
    r = spark.createDataFrame([(arn,)], "rid string").select(
        resources.short_id("rid").alias("s"), resources.canonical_id("rid").alias("c")).collect()[0]
    assert (r.s, r.c) == (arn, "db-6")


def test_creation_lookup_is_case_insensitive_and_keeps_row_count(spark):
    res = billing(spark, [{"line_item_resource_id": "I-1", "line_item_usage_start_date": day(5)}])
    cmap = _cmap(spark, [{"resource_short": "i-1", "first_create": T0 + dt.timedelta(days=1),
                          "sample_creator_arn": "arn:aws:iam::1:user/late"},
                         {"resource_short": "i-1", "first_create": T0, "sample_creator_arn": "arn:aws:iam::1:user/early",
                          "sample_creator_username": "  "}])
    rc = inventory.resource_costs(res, "EC2", "2025-12-01", "2025-12-31")
    out = inventory.attach_creation(rc, cmap).collect()
    assert len(out) == 1 and out[0].created_at == T0 and out[0].created_by == "early"


def test_audit_run_event_has_time_but_no_creator(spark):
    ids = spark.createDataFrame([("i-7",)], "resource_id string")
    audit = spark.createDataFrame(
        [("arn:aws:ec2:us-east-2:1:instance/i-7", "i-7", "RunInstances", T0 + dt.timedelta(days=35),
          "arn:aws:iam::1:user/u", "192.0.2.1", "2025", "12", "06")], schemas.AUDIT_EVENTS)
    out = inventory.audit_first_create(ids, audit, "2025-12-31").collect()
    assert len(out) == 1 and out[0].first_create is not None and out[0].creator_arn is None


def test_status_rules_and_merge_precedence(spark):
    rows = [{"line_item_resource_id": "i-1", "line_item_usage_start_date": day(30), "line_item_unblended_cost": 5.0},
            {"line_item_resource_id": "arn:aws:ec2:us-east-2:1:instance/i-1", "line_item_usage_start_date": day(30),
             "line_item_unblended_cost": 2.0},
            {"line_item_resource_id": "i-2", "line_item_usage_start_date": day(29)}]
    dmap = _dmap(spark, [{"resource_arn": "arn:aws:ec2:us-east-2:1:instance/i-1", "last_delete": T0}])
    inv = inventory.service_resource_inventory(billing(spark, rows), _cmap(spark, []), dmap, "AmazonEC2",
                                               "2025-12-01", "2025-12-31", "2025-12-31")
    status = {r.resource_id: r.status for r in inv.collect()}
    assert status == {"i-1": "running", "arn:aws:ec2:us-east-2:1:instance/i-1": "terminated", "i-2": "likely_terminated"}
    merged = {r.canonical_id: r for r in inventory.resource_inventory_merge(inv).collect()}
    assert merged["i-1"].cost == Decimal("7") and merged["i-1"].status == "terminated"
    assert merged["i-1"].member_count == 2 and merged["i-2"].status == "likely_terminated"


def _recs(spark, rows):
    base = {c: None for c in schemas.RECOMMENDATION_COLUMNS}
    data = [tuple(dict(base, **r)[c] for c in schemas.RECOMMENDATION_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.RECOMMENDATIONS)


def test_latest_snapshot_drops_accounts_seen_only_earlier(spark):
    df = _recs(spark, [{"recommendation_id": "a", "date": "2025-12-01", "account_id": "1"},
                       {"recommendation_id": "b", "date": "2025-12-21", "account_id": "2"}])
    assert recs.latest_snapshot(df, "1").count() == 0
    assert recs.latest_snapshot(df, "2").count() == 1


def test_newest_parseable_refresh_wins(spark):
    df = _recs(spark, [{"recommendation_id": "a", "date": "d", "last_refresh_timestamp": "Tue Feb 24 00:18:51 UTC 2026",
                        "action_type": "feb"},
                       {"recommendation_id": "a", "date": "d", "last_refresh_timestamp": "Mon Mar  2 10:00:00 UTC 2026",
                        "action_type": "mar"},
                       {"recommendation_id": "a", "date": "d", "last_refresh_timestamp": "N/A", "action_type": "junk"}])
    assert [r.action_type for r in recs.latest_recommendations(df).collect()] == ["mar"]


def test_savings_fallback_rules(spark):
    df = _recs(spark, [{"recommendation_id": str(i), "estimated_monthly_savings_after_discount": a,
                        "estimated_monthly_savings_before_discount": "9"} for i, a in enumerate(["0", "", "abc"])])
    out = {r.recommendation_id: r.savings for r in recs.shape_recommendations(df).collect()}
    assert out == {"0": 0.0, "1": 9.0, "2": 0.0}


def test_tag_text_parsing(spark):
    df = _recs(spark, [{"recommendation_id": "a", "tags": "{A=x, y, B=1, B=p=q}"},
                       {"recommendation_id": "b", "tags": "{}"}, {"recommendation_id": "c", "tags": None}])
    out = {(r.recommendation_id, r.tag_key): r.tag_value for r in recs.recommendation_tags(df).collect()}
    assert out == {("a", "A"): "x, y", ("a", "B"): "p=q"}


def test_categories(spark):
    df = _recs(spark, [{"recommendation_id": "a", "action_type": "PurchaseReservedInstances"},
                       {"recommendation_id": "b", "action_type": "Rightsize"},
                       {"recommendation_id": "c", "recommendation_source": "Billing and Cost Management"}])
    out = {r.recommendation_id: r.category for r in recs.classify_recommendations(df).collect()}
    assert out == {"a": "Compute Optimizer", "b": "Other", "c": "Billing & Cost Management"}


def test_volume_details_and_upgrade(spark):
    js = '{"ebsVolume":{"configuration":{"storage":{"type":"gp2","sizeInGb":100}}}}'
    df = _recs(spark, [{"recommendation_id": "a", "recommended_resource_details": js},
                       {"recommendation_id": "b", "recommended_resource_details": '{"ebsVolume": {broken'}])
    det = {r.recommendation_id: r.summary for r in recs.recommendation_details(df).collect()}
    assert det["a"] == "gp2 · 100 GiB" and det["b"] is None
    up = {r.recommendation_id: (r.upgrade, r.has_upgrade) for r in recs.volume_upgrades(df).collect()}
    assert up == {"a": ("gp3", True), "b": (None, False)}


def test_savings_summary_keeps_empty_categories(spark):
    feed = spark.createDataFrame([("Other", "low", 2.0), ("Other", "high", 3.0)],
                                 "category string, severity string, savings double")
    out = {r.category: (r["count"], r.savings) for r in recs.savings_summary(feed, "high").collect()}
    assert out == {"Compute Optimizer": (0, 0.0), "Billing & Cost Management": (0, 0.0), "Other": (1, 3.0),
                   "TOTAL": (2, 5.0)}


def test_carbon_levels(spark):
    df = spark.createDataFrame([(str(v), float(v)) for v in (0, 32, 33, 66, 100)], "region string, emissions double")
    out = {r.region: r.level for r in carbon.carbon_levels(df).collect()}
    assert out == {"0": "negligible", "32": "low", "33": "medium", "66": "high", "100": "high"}


def test_visible_accounts(spark):
    accounts = spark.createDataFrame([("1", None, None, None), ("2", None, "two", "master")], schemas.ACCOUNTS)
    grants = spark.createDataFrame([("u", "2"), ("u", "404"), ("a", "1")], schemas.ACCOUNT_GRANTS)
    users = spark.createDataFrame([("a", ["Admins"]), ("u", ["admins"]), ("n", None)], schemas.PORTAL_USERS)
    out = sorted((r.user_id, r.account_id, r.account_name, r.account_type, r.is_admin)
                 for r in access.visible_accounts(accounts, grants, users).collect())
    assert out == [("a", "1", "1", "standalone", True), ("a", "2", "two", "master", True),
                   ("u", "2", "two", "master", False)]


def test_short_match_ignores_arns(spark):
    res = billing(spark, [{"line_item_resource_id": "arn:aws:ec2:us-east-2:1:instance/i-5",
                           "line_item_usage_start_date": day(5)}])
    cmap = _cmap(spark, [{"resource_short": "i-5", "resource_arn": "arn:aws:ec2:us-east-2:1:instance/i-5",
                          "first_create": T0}])
    rc = inventory.resource_costs(res, "AmazonEC2", "2025-12-01", "2025-12-31")
    assert inventory.attach_creation(rc, cmap).collect()[0].created_at == T0
    assert inventory.attach_creation(rc, cmap, match="short").collect()[0].created_at is None


def test_wide_series(spark):
    from spendlens.operators import trends
    cells = spark.createDataFrame([(dt.date(2025, 12, 1), "EC2", Decimal("1.0000")),
                                   (dt.date(2025, 12, 2), "S3", Decimal("2.0000"))],
                                  "usage_date date, service string, cost decimal(38,4)")
    out = sorted(tuple(r) for r in trends.wide_series(cells, "usage_date", "service", "cost", ["EC2", "S3"]).collect())
    assert out == [(dt.date(2025, 12, 1), Decimal("1.0000"), Decimal("0.0000")),
                   (dt.date(2025, 12, 2), Decimal("0.0000"), Decimal("2.0000"))]


def test_resource_labels(spark):
    ids = ["arn:aws:ec2:us-east-2:1:instance/i-1", "arn:aws:rds:us-east-2:1:db:db-6",
           "arn:aws:elasticloadbalancing:us-west-2:1:loadbalancer/app/web/06", "i-9", "arn:aws:s3:::bucket"]
    df = spark.createDataFrame([(i,) for i in ids], "rid string")
    out = [r[0] for r in df.select(resources.resource_label("rid")).collect()]
    assert out == ["Instance: i-1", "db", "Loadbalancer: app/web/06", "i-9", "bucket"]
