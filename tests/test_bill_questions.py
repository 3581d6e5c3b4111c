"""Bill checks and chargeback on small made-up rows: nothing is lost, nothing counts twice."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.operators import bill_checks, chargeback, trends
from spendlens.plans import jobs
from spendlens.sources import schemas
from tests.rows import billing, day, raw_billing

COST = "line_item_unblended_cost"


def test_equal_rows_are_one_charge(spark):
    tags = [{"a": "1", "b": "2"}, {"b": "2", "a": "1"}, {}, None, {"a": "1", "b": None}]
    raw = raw_billing(spark, [{"resource_tags": t} for t in tags] + [{COST: None}, {COST: None}, {"line_item_product_code": "amazonec2"}])
    raw = raw.withColumn("identity_line_item_id", F.lit("one"))
    merged = bill_checks.merge_redelivered(raw)
    assert sorted(r.copies for r in merged.collect()) == [1, 1, 1, 1, 2, 2]
    assert merged.schema[:-1] == raw.schema
    assert bill_checks.merge_redelivered(merged.drop("copies")).where("copies > 1").count() == 0


def test_only_hours_after_the_last_deletion_are_late(spark):
    deletions = [(None, "I-1", dt.datetime(2025, 12, 2), "z"), (None, "i-1 ", dt.datetime(2025, 12, 5, 12, 30), "b"),
                 ("arn:x/i-1", None, dt.datetime(2025, 12, 5, 12, 30), "a"), (None, " ", dt.datetime(2025, 1, 1), "a"), (None, "i-2", None, "a")]
    dmap = spark.createDataFrame([d + (None,) * 5 for d in deletions], schemas.DELETION_MAP)
    b = billing(spark, [{"line_item_resource_id": r, "line_item_usage_start_date": day(d, hour=h), "line_item_line_item_type": t} for r, d, h, t in [
        ("i-1", 4, 0, "Usage"), ("i-1", 5, 12, "Usage"), ("arn:y/i-1", 5, 13, "Usage"), ("i-1", 6, 1, "Usage"), ("i-1", 6, 1, "Usage"),
        ("i-1", 7, 1, "Tax"), ("i-2", 7, 1, "Usage"), (" ", 7, 1, "Usage"), (None, 7, 1, "Usage")]])
    late = bill_checks.charges_after_deletion(b, dmap).collect()
    assert [tuple(r)[1:] for r in late] == [("i-1", dt.datetime(2025, 12, 5, 12, 30), "a", Decimal(3), 3, dt.datetime(2025, 12, 6, 1))]


@pytest.mark.parametrize("buckets", [1, bill_checks.BUCKETS])
def test_charges_of_existing_resources_are_left_out_first(spark, monkeypatch, buckets):
    monkeypatch.setattr(bill_checks, "BUCKETS", buckets)
    deletions = spark.createDataFrame([("gone", day(5)), ("gone", day(7)), ("kept", None)], "resource_key string, last_delete timestamp").where("last_delete is not null")
    rows = [("gone", day(4)), ("gone", day(6)), ("gone", day(8)), ("kept", day(8)), ("gone", None), (None, day(8))]
    charges = spark.createDataFrame(rows, "resource_key string, hour timestamp")
    # What is left may hold charges before the last deletion, but none after it is missing.
    assert sorted(map(tuple, bill_checks._may_be_late(charges, deletions).collect())) == [("gone", day(6)), ("gone", day(8))]


def test_parts_explain_the_whole_change(spark):
    rows = [("up", 11, 1.0), ("UP ", 12, 3.0), ("down", 11, 5.0), ("down", 12, 4.5), ("new", 12, 2.0), ("gone", 11, 7.0), (None, 11, 1.0), (" ", 12, 0.25),
            ("new", 10, 99.0), ("free", 11, None)]
    b = billing(spark, [{"line_item_resource_id": r, "line_item_usage_start_date": day(3, m), COST: c} for r, m, c in rows])
    r = bill_checks.cost_change_drivers(b, ("2025-11-01", "2025-11-30"), ("2025-12-01", "2025-12-31")).first()
    assert tuple(r)[2:] == tuple(map(Decimal, ("14", "9.75", "2", "-7", "2", "-0.5", "-0.75")))
    assert r.cost_before + sum(tuple(r)[4:]) == r.cost_after


def test_statement_adds_up_to_the_bill(spark):
    def charge(account, project, cost, resource=None):
        return {"line_item_usage_account_id": account, "resource_tags": project and {"user:Project": project}, COST: cost, "line_item_resource_id": resource}

    u = billing(spark, [charge("1", "a", 3.0), charge("1", "b", 1.0), charge("1", "c", -2.0), charge("1", None, 8.0), charge("2", None, 5.0),
                        charge("2", "d", -1.0), charge("3", "a", 6.0, "i-9"), charge("3", None, 4.0, "i-9"), charge("3", None, None)])
    rows = {(r.account_id, r.project): (float(r.direct_cost), r.shared_cost, r.total_cost) for r in chargeback.chargeback_statement(u).collect()}
    assert rows == {("1", "a"): (3, 6, 9), ("1", "b"): (1, 2, 3), ("1", "c"): (-2, 0, -2), ("2", "d"): (-1, 0, -1), ("2", "<UNMAPPED>"): (0, 5, 5),
                    ("3", "a"): (10, 0, 10)}


def test_emissions_go_to_those_who_paid(spark):
    carbon = spark.createDataFrame([("2025-12", "eu", "P", "1", None, 8.0), ("2025-12", "us", "P", "1", None, 4.0), ("2025-12", None, None, "1", None, 1.0),
                                    ("2025-11", None, "P", "1", None, 2.0), ("2025-12", None, "P", "1", None, None)], schemas.CARBON)
    u = billing(spark, [{"line_item_usage_account_id": "1", "line_item_product_code": p, COST: c, "line_item_resource_id": None,
                         "resource_tags": t and {"user:Project": t}} for p, c, t in [("P", 1.0, "a"), ("P", 2.0, None), ("P", -5.0, "b"), (None, 3.0, "a")]])
    found = {(r.usage_period, r.project): r.emissions for r in chargeback.carbon_by_project(carbon, u).collect()}
    assert found == pytest.approx({("2025-12", "a"): 4.0, ("2025-12", "<UNMAPPED>"): 9.0, ("2025-11", "<UNMAPPED>"): 2.0})


def test_forecast_of_steady_spend(spark):
    # Every day costs 2, Sundays 9 more; the fee is not expected again.
    days = [dt.datetime(2025, 11, 1, 5) + dt.timedelta(days=i) for i in range(50)]
    rows = [{"line_item_usage_start_date": d, COST: 2.0 + 9 * (d.weekday() == 6)} for d in days]
    fee = {"line_item_usage_start_date": days[30], COST: 100.0, "line_item_usage_account_id": "new", "line_item_line_item_type": "Fee"}
    found = {r.account_id: tuple(r)[1:] for r in trends.month_end_forecast(billing(spark, rows + [fee]), "2025-12-20").collect()}
    # November has five Sundays, December two up to the 20th and two after it.
    assert found == {"000000000001": (Decimal(105), Decimal(58), 40.0, 98.0), "new": (Decimal(0), Decimal(100), 0.0, 100.0)}


def test_forecast_is_close_on_a_past_month(spark, data_root):
    tables = str(data_root / "sf0.01")
    forecast = jobs.month_end_forecast(spark, tables, "2025-11-20").agg(F.sum("forecast")).first()[0]
    spent = float(jobs.total_cost(spark, tables, "2025-11-01", "2025-11-30").first()[0])
    assert abs(forecast - spent) < 0.25 * spent, (forecast, spent)
