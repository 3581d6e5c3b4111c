"""Account labels and which accounts each portal user may see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import account_label, service_raw
from spendlens.functions.money import SUM_TYPE, sum_cost

ADMIN_GROUP = "Admins"
# Largest account table broadcast to every admin user row.
MAX_BROADCAST_ACCOUNTS = 100_000


def label_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("accountId").alias("account_id"), account_label("name", "accountId").alias("label"),
                           F.coalesce("accountType", F.lit("standalone")).alias("account_type"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def visible_accounts(accounts: DataFrame, grants: DataFrame, users: DataFrame) -> DataFrame:
    """One row per user and visible account: admins see every onboarded account,
    other users see granted accounts that exist. A listing filter, not a
    security boundary."""
    acc = accounts.select(F.col("accountId").alias("account_id"),
                          F.coalesce("name", "accountId").alias("account_name"),
                          F.coalesce("accountType", F.lit("standalone")).alias("account_type"))
    flagged = users.select(F.col("id").alias("user_id"),
                           F.coalesce(F.array_contains("groups", ADMIN_GROUP), F.lit(False)).alias("is_admin"))
    admins = flagged.where("is_admin").crossJoin(broadcast_if_small(acc, MAX_BROADCAST_ACCOUNTS))
    granted = (flagged.where(~F.col("is_admin"))
               .join(grants.select(F.col("userId").alias("user_id"), F.col("accountId").alias("account_id")), "user_id")
               .join(acc, "account_id"))
    cols = ["user_id", "account_id", "account_name", "account_type", "is_admin"]
    return admins.select(*cols).unionByName(granted.select(*cols)).distinct()


def user_spend_overview(u: DataFrame, accounts: DataFrame, grants: DataFrame, users: DataFrame) -> DataFrame:
    """Each user's number of visible accounts, their spend together, and the service that costs most there.

    Charges are added up per account and service before users come in, so no
    line item is copied for each user who may see it. All admins see the same
    accounts and are reckoned as one viewer.
    """
    known = accounts.select(F.col("accountId").alias("account_id")).distinct()
    people = users.select(F.col("id").alias("user_id"), F.coalesce(F.array_contains("groups", ADMIN_GROUP), F.lit(False)).alias("is_admin"))
    viewer = F.when(~F.col("is_admin"), F.col("user_id"))
    people = people.withColumn("viewer", viewer)
    granted = grants.select(F.col("userId").alias("viewer"), F.col("accountId").alias("account_id")).distinct().join(known, "account_id")
    visible = known.select("account_id", F.lit(None).cast("string").alias("viewer")).unionByName(granted)

    spent = u.groupBy(F.col("line_item_usage_account_id").alias("account_id"), service_raw().alias("service")).agg(sum_cost().alias("cost"))
    per_service = visible.join(spent, "account_id").groupBy("viewer", "service").agg(F.sum("cost").cast(SUM_TYPE).alias("cost"))
    spend = per_service.groupBy("viewer").agg(F.sum("cost").cast(SUM_TYPE).alias("total"), F.min(F.struct((-F.col("cost")).alias("c"), "service")).alias("top"))
    seen = visible.groupBy("viewer").agg(F.count(F.lit(1)).alias("accounts")).alias("seen").join(
        spend.alias("spend"), F.expr("seen.viewer <=> spend.viewer"), "left").select("seen.viewer", "accounts", "total", "top")
    return people.alias("p").join(seen.alias("s"), F.expr("p.viewer <=> s.viewer"), "left").select(
        "user_id", F.coalesce("accounts", F.lit(0)).cast("long").alias("visible_accounts"),
        F.coalesce("total", F.lit(0)).cast(SUM_TYPE).alias("total_cost"), F.col("top.service").alias("top_service"),
        (-F.col("top.c")).cast(SUM_TYPE).alias("top_service_cost"))
