"""Lifecycle maps that grow with each delivery, and spend by portal user; rows are made up."""

import datetime as dt
from decimal import Decimal

from spendlens.operators import access, lifecycle_maps
from spendlens.plans import jobs
from spendlens.sources import schemas
from tests.rows import billing


def event(rid, name, hour, day, actor="arn:a/x", ip="1"):
    return (None, rid, name, dt.datetime(2025, 12, 1, hour) if hour is not None else None, actor, ip, "2025", "12", f"{day:02d}")


def test_updates_in_steps_equal_one_update(spark, scratch):
    events = [event("i-1", "RunInstances", 5, 1), event("I-1 ", "RunInstances", 3, 2), event("i-1", "TerminateInstances", 9, 2),
              event("i-1", "TerminateInstances", 9, 3, "arn:a/b"), event("i-2", "CreateTags", 1, 3), event(" ", "CreateVolume", 1, 3),
              event("i-3", "CreateVolume", None, 3), event("old", "CreateVolume", 7, 3)]
    t = dt.datetime(2025, 11, 1)
    creations = [(None, "OLD", t, "arn:me", None, None, "2025", "11", "01"), ("arn:x/never", None, None, None, None, None, "2025", "11", "01")]

    def tables(name, n):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(events[:n], schemas.AUDIT_EVENTS).write.parquet(f"{folder}/audit_events.parquet")
        spark.createDataFrame(creations, schemas.CREATION_MAP).write.parquet(f"{folder}/creation_map.parquet")
        return folder

    def rows(df):
        return sorted(tuple(r)[:5] for r in df.collect())

    whole = jobs.lifecycle_map_update(spark, tables("whole", 8), output=f"{scratch}/one")
    jobs.lifecycle_map_update(spark, tables("some", 1), output=f"{scratch}/a")
    second = jobs.lifecycle_map_update(spark, tables("more", 3), previous=f"{scratch}/a", output=f"{scratch}/b")
    assert {(r.kind, r.resource_key): r.changed for r in second.collect()} == {("create", "i-1"): True, ("delete", "i-1"): True, ("create", "old"): False}
    third = jobs.lifecycle_map_update(spark, f"{scratch}/whole", previous=f"{scratch}/b", output=f"{scratch}/c")
    assert rows(third) == rows(whole) == [
        ("create", "i-1", dt.datetime(2025, 12, 1, 3), "arn:a/x", "1"), ("create", "old", t, "arn:me", None),
        ("delete", "i-1", dt.datetime(2025, 12, 1, 9), "arn:a/b", "1")]
    again = jobs.lifecycle_map_update(spark, f"{scratch}/whole", previous=f"{scratch}/c", output=f"{scratch}/d")
    assert rows(again) == rows(whole) and not any(r.changed for r in again.collect())
    audit = spark.read.parquet(f"{scratch}/whole/audit_events.parquet")
    assert lifecycle_maps.pending_events(spark, audit, f"{scratch}/b").count() == 5
    assert lifecycle_maps.pending_events(spark, audit, f"{scratch}/c").count() == 0
    assert spark.read.parquet(f"{scratch}/c/deletion_map").count() == 1


def test_users_see_the_spend_of_their_accounts(spark):
    accounts = spark.createDataFrame([("1", None, "a", None), ("2", None, None, None), ("3", None, None, None)], schemas.ACCOUNTS)
    users = spark.createDataFrame([("ada", ["Admins"]), ("amy", ["Admins", "x"]), ("bob", None), ("cy", ["admins"]), ("dee", [])], schemas.PORTAL_USERS)
    grants = spark.createDataFrame([("bob", "1"), ("bob", "1"), ("bob", "9"), ("cy", "3"), ("ada", "1")], schemas.ACCOUNT_GRANTS)
    u = billing(spark, [{"line_item_usage_account_id": a, "line_item_product_code": p, "line_item_unblended_cost": c}
                        for a, p, c in [("1", "B", 2.0), ("1", "A", 2.0), ("2", "A", 5.0), ("2", "B", None), ("9", "C", 99.0)]])
    got = {r.user_id: tuple(r)[1:] for r in access.user_spend_overview(u, accounts, grants, users).collect()}
    everything = (3, Decimal(9), "A", Decimal(7))
    assert got == {"ada": everything, "amy": everything, "bob": (1, Decimal(4), "A", Decimal(2)), "cy": (1, Decimal(0), None, None), "dee": (0, Decimal(0), None, None)}
