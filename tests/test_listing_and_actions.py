"""Numbering in parallel, the inventory listing, savings actions and single-file exports, on small made-up rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens.operators import listing, numbering, recommendations
from spendlens.sources.schemas import RECOMMENDATIONS
from tests.rows import billing


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"), (F.col("id") % 3 == 0).alias("hot")).repartition(7)
    numbered = numbering.number_rows(rows, [F.col("hot").desc(), F.col("id").asc()])
    expected = sorted(((r.hot, r.id) for r in rows.collect()), key=lambda r: (not r[0], r[1]))
    got = numbered.orderBy("position").collect()
    assert [(r.hot, r.id) for r in got] == expected
    assert [r.position for r in got] == list(range(1, 5001))
    assert numbering.number_rows(rows.limit(0), [F.col("id").asc()]).count() == 0


INVENTORY = ("account_id string, resource_id string, product_code string, region string, cost decimal(38,10), usage_types string, "
             "first_seen date, last_seen date, created_at timestamp, created_by string, deleted_at timestamp, deleted_by string, "
             "status string, owner string, project string")


def resource(rid, cost, created=None, created_by=None, deleted_by=None, owner="o", status="running", region="us", account="1"):
    day = dt.date(2025, 12, 1)
    return (account, rid, "AmazonEC2", region, Decimal(cost), "Box", day, day, created, created_by, None, deleted_by, status, owner, "p")


def test_listing_searches_people_and_orders(spark):
    t = dt.datetime(2025, 12, 3)
    inv = spark.createDataFrame([
        resource("arn:x/i-1", "1", t, "Ann 100%"), resource("i-1", "5", None, None, "bob", status="terminated"),
        resource("i-2", "9", t, "ann 100%"), resource("i-3", "7", None, None, "ANN 100% x", region="eu"),
        resource("i-4", "2", None, None, None, owner="ann"), resource("i-5", "2", None, None, None, owner=None)], INVENTORY)

    def ids(**options):
        return [r.canonical_id for r in listing.inventory_listing(inv, **options).orderBy("position").collect()]

    assert ids(term="aNN 100%") == ["i-2", "i-3"]
    assert ids(term="BOB") == ids(term="bob") == ["i-1"]
    assert ids() == ["i-2", "i-3", "i-1", "i-4", "i-5"]
    assert ids(sort="created") == ["i-2", "i-1", "i-3", "i-4", "i-5"]
    assert ids(sort="name", region="us", status="Active") == ["i-2", "i-4", "i-5"]
    merged = listing.inventory_listing(inv, "bob").first()
    assert (merged.name, merged.cost, merged.status, merged.created_by) == ("i-1", Decimal("6"), "terminated", None)
    with pytest.raises(ValueError):
        listing.inventory_listing(inv, sort="age")


def test_one_action_per_recommendation_with_many_charges(spark):
    def rec(rid, arn, after="3", refresh="Tue Nov  4 13:02:11 UTC 2025", date="2025-12-21"):
        row = dict.fromkeys(RECOMMENDATIONS.names) | {"recommendation_id": rid, "date": date, "resource_arn": arn, "last_refresh_timestamp": refresh,
                                                      "estimated_monthly_savings_after_discount": after}
        return tuple(row.values())

    recs = spark.createDataFrame([
        rec("a", "arn:aws:ec2:x:1:instance/I-1 "), rec("a", "arn:z", "2"), rec("a", "arn:new", "9", "N/A"), rec("b", None), rec("c", " "),
        rec("d", "vol-9"), rec("old", "i-1", date="2025-12-11")], RECOMMENDATIONS)
    u = billing(spark, [{"line_item_resource_id": " i-1", "line_item_unblended_cost": 0.5, "resource_tags": {"user_owner": "Zoe", "user:Project": "P"}}] * 40 + [
        {"line_item_resource_id": "arn:q/i-1", "line_item_unblended_cost": 30.0, "resource_tags": {"user_owner": "Max"}},
        {"line_item_resource_id": "i-1", "line_item_unblended_cost": 90.0}, {"line_item_resource_id": "i-1", "line_item_unblended_cost": None},
        {"line_item_resource_id": " ", "line_item_unblended_cost": 1.0}, {"line_item_resource_id": None}])
    got = {r.recommendation_id: tuple(r)[1:] for r in recommendations.savings_action_list(recs, u).collect()}
    assert got == {"a": ("arn:aws:ec2:x:1:instance/I-1 ", 3.0, Decimal("140"), "Max", "P"), "b": (None, 3.0, None, None, None),
                   "c": (" ", 3.0, None, None, None), "d": ("vol-9", 3.0, None, None, None)}
