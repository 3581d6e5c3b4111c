"""Time series of spend: daily, weekly and monthly views, anomalies, zero-filled
series and their statistics.

Line items are aggregated once to (day, key); every later step (runs of seven
days, month buckets, zero filling, top series) works on those small daily
tables. Calendar dimensions (observed days or months) are bounded by the
length of the range, which is what makes their broadcast safe.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import labels
from spendlens.functions.money import SUM_TYPE, cost_or_zero, round_double, round_to, row_cents, sum_cost
from spendlens.functions.text import after_last, nonblank
from spendlens.scope import to_date
from spendlens.session import materialize

DAY = "usage_date"


def daily_cost_by_service(u: DataFrame) -> DataFrame:
    """Spend per day and aliased service label, to 4 places."""
    return (u.groupBy(F.col(DAY), labels.service_alias(labels.service_raw()).alias("service"))
            .agg(round_to(sum_cost(), 4).alias("cost")))


def daily_cost_trend(u: DataFrame) -> DataFrame:
    """Per day, the sum of per-row rounded cents divided by 100."""
    return (u.groupBy(DAY).agg((F.sum(row_cents()).cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("cost")))


def daily_cost_by_account(u: DataFrame) -> DataFrame:
    """Spend per day and account label (that day's largest name, else the id)."""
    per_account = (u.groupBy(DAY, "line_item_usage_account_id")
                   .agg(sum_cost().alias("cost"), F.max("line_item_usage_account_name").alias("name")))
    return (per_account.groupBy(DAY, F.coalesce("name", "line_item_usage_account_id").alias("label"))
            .agg(F.sum("cost").cast(SUM_TYPE).alias("cost")))


def daily_total(u: DataFrame) -> DataFrame:
    """Chat form: spend per day rounded after summing."""
    return u.groupBy(DAY).agg(round_to(sum_cost(), 2).alias("daily_cost"))


def monthly_cost_trend(u: DataFrame) -> DataFrame:
    """Chat form: spend per ``yyyy-MM`` month to the cent."""
    return (u.groupBy(F.date_format(DAY, "yyyy-MM").alias("month"))
            .agg(round_to(sum_cost(), 2).alias("total_cost")))


def stored_series(daily: DataFrame) -> DataFrame:
    """Write a daily series, one row per day and key, for steps that read it more than once."""
    return materialize(daily.sparkSession, daily, "daily_series")


def _observed(daily: DataFrame, period: str) -> DataFrame:
    """One row holding the sorted array of observed periods (bounded by the range)."""
    return daily.agg(F.array_sort(F.collect_set(period)).alias("_periods"))


def dense_series(daily: DataFrame, period: str, key: str, value: str) -> DataFrame:
    """Every observed period x every key, with 0 where a key has no value.

    ``daily`` is read twice; see ``stored_series``.

    Each key collects its own (period, value) entries into a map, then walks
    the broadcast one-row array of observed periods; periods with no data at
    all stay absent. Output rows = periods x keys.
    """
    periods = _observed(daily, period)
    zero = F.lit(0).cast(daily.schema[value].dataType)
    per_key = daily.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(period, value))).alias("_m"))
    filled = (per_key.crossJoin(F.broadcast(periods))
              .select(key, F.explode("_periods").alias(period), "_m"))
    return filled.select(period, key, F.coalesce(F.try_element_at("_m", F.col(period)), zero).alias(value))


def wide_series(cells: DataFrame, period: str, key: str, value: str, keys: list[str]) -> DataFrame:
    """One row per period and one column per listed key (0 where missing).

    The key list is passed in (for example the top-k keys), so the pivot needs
    no extra pass to discover its columns.
    """
    zero = F.lit(0).cast(cells.schema[value].dataType)
    wide = cells.groupBy(period).pivot(key, keys).agg(F.first(value))
    return wide.select(period, *[F.coalesce(F.col(f"`{k}`"), zero).alias(k) for k in keys])


def dense_daily_service_series(daily: DataFrame) -> DataFrame:
    return dense_series(daily, DAY, "service", "cost").select(DAY, "service", "cost")


def monthly_cost_by_service(daily: DataFrame) -> DataFrame:
    """Monthly sums of the 4-place daily values, zero-filled over observed months."""
    monthly = (daily.groupBy(F.trunc(DAY, "month").alias("month"), "service")
               .agg(F.sum("cost").cast("decimal(38,4)").alias("cost")))
    return dense_series(monthly, "month", "service", "cost").select("month", "service", "cost")


def weekly_cost_by_service(daily: DataFrame) -> DataFrame:
    """Sums per service over runs of seven observed days (not calendar weeks)."""
    days = daily.select(DAY).distinct()
    runs = (days.withColumn("_run", F.floor((F.row_number().over(Window.orderBy(DAY)) - 1) / 7))
            .withColumn("week_start", F.min(DAY).over(Window.partitionBy("_run")))
            .withColumn("week_end", F.max(DAY).over(Window.partitionBy("_run"))))
    return (daily.join(runs, DAY).groupBy("week_start", "week_end", "service")
            .agg(F.sum("cost").cast("decimal(38,4)").alias("cost")))


def cost_anomalies(rows: DataFrame, as_of, ratio: float = 1.3, floor: float = 1.0, k: int = 15) -> DataFrame:
    """Resources whose average daily spend over ``[as_of-7, as_of]`` (divided by 7)
    exceeds ``ratio`` x the average over ``[as_of-14, as_of-7)`` and ``floor``.

    ``rows`` are usage rows of ``[as_of-14, as_of]``. Comparisons use exact sums.
    """
    day = to_date(as_of)
    cut = F.lit(day - dt.timedelta(days=7))
    rid = F.col("line_item_resource_id")
    cost = cost_or_zero()
    sums = (rows.where(rid.isNotNull() & (rid != ""))
            .groupBy(rid.alias("rid"), F.col("line_item_product_code").alias("service"))
            .agg(F.coalesce(F.sum(F.when(F.col(DAY) >= cut, cost)), F.lit(0)).cast(SUM_TYPE).alias("recent"),
                 F.coalesce(F.sum(F.when(F.col(DAY) < cut, cost)), F.lit(0)).cast(SUM_TYPE).alias("prior")))
    # Narrow enough that the product keeps all of its places.
    exact = "decimal(28,10)"
    ratio_d = F.lit(str(ratio)).cast("decimal(9,6)")
    floor_d = F.lit(str(floor * 7)).cast("decimal(20,10)")
    flagged = sums.where((F.col("recent").cast(exact) > F.col("prior").cast(exact) * ratio_d) & (F.col("recent") > floor_d))
    seven = F.lit(7).cast("decimal(2,0)")
    out = flagged.select(
        after_last("rid", "/").alias("resource_id"), "service",
        round_double(F.col("recent") / seven, 2).alias("recent_avg"),
        round_double(F.col("prior") / seven, 2).alias("prior_avg"),
        round_double((F.col("recent") - F.col("prior")) / seven, 2).alias("daily_increase"),
        F.when(F.col("prior") != 0, round_double((F.col("recent") - F.col("prior")) * 100 / F.col("prior"), 1))
        .alias("pct"))
    return out.orderBy(F.col("daily_increase").desc(), "resource_id", "service").limit(k)


def service_resource_trends(u: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` services by spend with a zero-filled daily cost array over all
    observed days and the sum of daily distinct resource counts."""
    rid = F.col("line_item_resource_id")
    code = F.col("line_item_product_code")
    rows = u.where(rid.isNotNull() & code.isNotNull() & (code != ""))
    daily = (rows.groupBy(DAY, labels.service_alias(labels.service_raw()).alias("service"))
             .agg(sum_cost().alias("cost"), F.countDistinct(rid).alias("resources")))
    daily = stored_series(daily)
    per_service = (daily.groupBy("service")
                   .agg(F.sum("cost").cast(SUM_TYPE).alias("total_cost"),
                        F.sum("resources").cast("long").alias("resource_days"),
                        F.map_from_entries(F.collect_list(F.struct(DAY, "cost"))).alias("_m")))
    top = per_service.orderBy(F.col("total_cost").desc(), F.col("service").asc()).limit(k)
    days = _observed(daily, DAY)
    zero = F.lit(0).cast(SUM_TYPE)
    return (top.crossJoin(F.broadcast(days))
            .select("service", "total_cost",
                    F.transform("_periods", lambda d: F.coalesce(F.try_element_at("_m", d), zero)).alias("daily_costs"),
                    "resource_days"))


def top_series(cells: DataFrame, k: int = 8, min_point=None, key: str = "service") -> DataFrame:
    """All cells of the ``k`` keys with the largest positive totals; optionally
    drop cells at or below ``min_point``."""
    totals = cells.groupBy(key).agg(F.sum("cost").alias("_total")).where(F.col("_total") > 0)
    keep = totals.orderBy(F.col("_total").desc(), F.col(key).asc()).limit(k).select(key)
    out = cells.join(F.broadcast(keep), key, "left_semi")
    if min_point is not None:
        out = out.where(F.col("cost") > F.lit(min_point))
    return out.select(*cells.columns)


def trend_statistics(trends: DataFrame, cells: DataFrame) -> DataFrame:
    """Totals, cost per resource-day and leading services over the trends, and the
    range of the charted cells, in one row."""
    ok = trends.where((F.col("total_cost") > 0) & (F.col("resource_days") > 0))
    stats = ok.agg(
        F.count(F.lit(1)).alias("services"),
        F.sum("total_cost").cast("double").alias("total_cost"),
        F.sum("resource_days").cast("long").alias("resource_days"),
        F.min_by("service", F.struct(-F.col("total_cost"), "service")).alias("costliest_service"),
        F.min_by("service", F.struct(-F.col("resource_days"), "service")).alias("busiest_service"))
    stats = stats.withColumn("cost_per_resource_day", F.try_divide(F.col("total_cost"), F.col("resource_days")))
    rng = cells.agg(F.min("cost").cast("double").alias("min_point"), F.max("cost").cast("double").alias("max_point"))
    rng = rng.withColumn("mid_point", (F.col("min_point") + F.col("max_point")) / 2)
    return stats.crossJoin(rng).select("services", "total_cost", "resource_days", "cost_per_resource_day",
                                       "costliest_service", "busiest_service", "min_point", "max_point", "mid_point")


def day_over_day(trend: DataFrame, as_of) -> DataFrame:
    """Change between the last two observed days and the as-of month progress."""
    day = to_date(as_of)
    progress = int((100 * day.day / calendar.monthrange(day.year, day.month)[1]) + 0.5)
    last2 = trend.orderBy(F.col(DAY).desc()).limit(2)
    two = F.count(F.lit(1)) == 2
    out = last2.agg(F.max(DAY).alias("last_day"), F.max_by("cost", DAY).alias("last_cost"),
                    F.when(two, F.min(DAY)).alias("prev_day"), F.when(two, F.min_by("cost", DAY)).alias("prev_cost"))
    change = F.when(F.col("prev_cost") > 0,
                    (F.col("last_cost") - F.col("prev_cost")).cast("double") * 100.0 / F.col("prev_cost").cast("double"))
    return out.select("last_day", "last_cost", "prev_day", "prev_cost", change.alias("change_pct"),
                      F.lit(progress).cast("int").alias("month_progress"))


# Weeks before the as-of date that tell what a weekday costs.
PROFILE_WEEKS = 4
# Charged once or once a month, whatever is used.
FEE_TYPES = ["Fee", "RIFee"]


def month_end_forecast(u: DataFrame, as_of) -> DataFrame:
    """Each account's expected spend for the whole month of ``as_of``, beside the month before.

    What was spent so far stands; every day left is expected to cost what that
    weekday cost on average over the four weeks up to ``as_of``, days without
    charges included. Fees are not expected again. ``u`` holds usage rows from the first day of the
    month before to ``as_of``; one aggregate gives all figures.
    """
    today = to_date(as_of)
    first = today.replace(day=1)
    end = first.replace(day=calendar.monthrange(first.year, first.month)[1])
    left = [0] * 7
    for i in range((end - today).days):
        left[(today + dt.timedelta(days=i + 1)).weekday()] += 1
    profile = (F.col(DAY) > F.lit(today - dt.timedelta(weeks=PROFILE_WEEKS))) & ~F.col("line_item_line_item_type").isin(FEE_TYPES)
    weight = F.get(F.array(*[F.lit(n) for n in left]), F.weekday(DAY))
    this_month = F.col(DAY) >= F.lit(first)

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(SUM_TYPE)

    cost = cost_or_zero()
    sums = u.groupBy(F.col("line_item_usage_account_id").alias("account_id")).agg(
        total(F.when(~this_month, cost)).alias("previous_month"), total(F.when(this_month, cost)).alias("spent"),
        total(F.when(profile, cost * weight)).alias("_rest"))
    rest = F.col("_rest").cast("double") / PROFILE_WEEKS
    return sums.select("account_id", round_to("previous_month", 2).alias("previous_month"), round_to("spent", 2).alias("spent"),
                       round_double(rest, 2).alias("expected_rest"), round_double(F.col("spent").cast("double") + rest, 2).alias("forecast"))


def service_last_change(trends: DataFrame) -> DataFrame:
    """Percentage change between the last two points of each service's series."""
    arr = F.col("daily_costs")
    last = F.element_at(arr, -1).cast("double")
    prev = F.element_at(arr, -2).cast("double")
    change = (F.when(F.size(arr) < 2, F.lit(0.0))
              .when(prev != 0, (last - prev) * 100.0 / prev)
              .when(last > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
    return trends.select("service", change.alias("change_pct"))


# log2 of the sketch size: about 0.8% standard error; small sets stay exact.
HLL_LG_K = 14


def approx_daily_active_resources(u: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct resources per day and service from mergeable HLL
    sketches (partial sketches per task, merged after the shuffle)."""
    rid = nonblank("line_item_resource_id")
    rows = u.where(rid.isNotNull())
    return (rows.groupBy(DAY, labels.service_alias(labels.service_raw()).alias("service"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(rid, lg_k)).cast("long").alias("resources")))


def cost_percentiles_by_service(u: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-resource spend within each service."""
    rid = nonblank("line_item_resource_id")
    per_resource = (u.where(rid.isNotNull())
                    .groupBy(labels.service_alias(labels.service_raw()).alias("service"), rid.alias("rid"))
                    .agg(sum_cost().cast("double").alias("cost")))
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return (per_resource.groupBy("service").agg(F.count(F.lit(1)).alias("resources"), q.alias("_q"))
            .select("service", "resources", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))
