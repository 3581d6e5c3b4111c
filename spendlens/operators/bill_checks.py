"""Questions about a bill: charges delivered twice, charges for deleted resources, and what changed between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import COST, SUM_TYPE, cost_or_zero, sum_cost
from spendlens.functions.resources import canonical_id
from spendlens.functions.text import nonblank
from spendlens.operators.filters import USAGE_START, filter_dates, filter_usage
from spendlens.operators.inventory import lifecycle_key
from spendlens.scope import to_date

ACCOUNT = "line_item_usage_account_id"


def _resource() -> F.Column:
    return F.lower(canonical_id(nonblank("line_item_resource_id")))


def merge_redelivered(raw: DataFrame) -> DataFrame:
    """One row per charge, however often it was delivered, with the number of ``copies``.

    Only rows that are equal in every column are copies; rows that share an id
    but differ elsewhere are different charges. The order of map entries does
    not matter.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


#: Resource keys are dealt into so many buckets, so the table of buckets stays small for any number of deletions.
BUCKETS = 1 << 18


def _may_be_late(charges: DataFrame, deletions: DataFrame) -> DataFrame:
    """``charges`` without most that are not late.

    Every bucket has the time of its first deletion and 64 bits, and each deleted
    resource sets one of these. A charge stays if it is later and its bit is set.
    """
    place = F.pmod(F.xxhash64("resource_key"), F.lit(64 * BUCKETS))
    bucket, bit = F.shiftright(place, 6).alias("bucket"), place.bitwiseAND(F.lit(63)).cast("int")
    first = deletions.select(bucket, bit.alias("bit"), "last_delete").groupBy("bucket").agg(
        F.min("last_delete").alias("first_delete"), F.bit_or(F.expr("shiftleft(1L, bit)")).alias("deleted"))
    later = (F.col("hour") > F.col("first_delete")) & (F.bit_get("deleted", bit) == 1)
    return charges.withColumn("bucket", bucket).join(F.broadcast(first), "bucket").where(later).select(*charges.columns)


def charges_after_deletion(b: DataFrame, dmap: DataFrame) -> DataFrame:
    """Resources that are still charged after their last recorded deletion, with what that costs.

    Most charges are of resources that still exist, and are left out before any
    are shuffled. The others are added up per hour before they meet the deletion,
    so a resource with very many charges stays small. An hour that had begun when
    the resource was deleted is not late.
    """
    arn = F.col("sample_deleter_arn")
    latest = F.min(F.struct((-F.unix_micros("last_delete")).alias("t"), arn.isNull().alias("n"), arn.alias("deleter_arn"), "last_delete"))
    deletions = dmap.where("last_delete is not null").withColumn("resource_key", lifecycle_key()).where("trim(resource_key) <> ''")
    deleted = deletions.groupBy("resource_key").agg(latest.alias("d")).select("resource_key", F.col("d.last_delete").alias("deleted_at"), "d.deleter_arn")
    charges = filter_usage(b).select(F.col(ACCOUNT).alias("account_id"), _resource().alias("resource_key"), F.col(USAGE_START).alias("hour"), COST)
    hours = (_may_be_late(charges.where("resource_key is not null"), deletions).groupBy("account_id", "resource_key", "hour")
             .agg(sum_cost().alias("cost"), F.count(F.lit(1)).alias("charges")))
    return hours.join(deleted, "resource_key").where("hour > deleted_at").groupBy("account_id", "resource_key", "deleted_at", "deleter_arn").agg(
        F.sum("cost").cast(SUM_TYPE).alias("late_cost"), F.sum("charges").alias("late_charges"), F.max("hour").alias("last_charge"))


def cost_change_drivers(b: DataFrame, before: tuple, after: tuple) -> DataFrame:
    """Why spend changed between two periods, per account and product: new, vanished, costlier and cheaper resources.

    ``before`` and ``after`` are first and last days. The first period's cost plus
    the five parts is the second period's cost.
    """
    days = [tuple(map(to_date, period)) for period in (before, after)]
    first, second = (F.col("usage_date").between(*map(F.lit, period)) for period in days)
    rows = filter_usage(filter_dates(b, min(d[0] for d in days), max(d[1] for d in days))).where(first | second)

    def total(period) -> F.Column:
        # NULL where the period has no rows. Narrow enough that differences keep all places.
        return F.sum(F.when(period, cost_or_zero())).cast("decimal(36,10)")

    groups = [F.col(ACCOUNT).alias("account_id"), F.col("line_item_product_code").alias("product_code")]
    resources = rows.groupBy(*groups, _resource().alias("resource")).agg(total(first).alias("was"), total(second).alias("now"))
    was, now, named = F.col("was"), F.col("now"), F.col("resource").isNotNull()
    zero = F.lit(0).cast("decimal(36,10)")
    change = F.coalesce(now, zero) - F.coalesce(was, zero)

    def part(condition, value=change) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, value)), zero).cast(SUM_TYPE)

    both = named & was.isNotNull() & now.isNotNull()
    return resources.groupBy("account_id", "product_code").agg(
        part(F.lit(True), was).alias("cost_before"), part(F.lit(True), now).alias("cost_after"),
        part(named & was.isNull()).alias("new_cost"), part(named & now.isNull()).alias("gone_cost"),
        part(both & (change > 0)).alias("increase"), part(both & (change < 0)).alias("decrease"), part(~named).alias("unassigned_change"))
