"""Invariants over generated billing rows."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlens.operators import allocation, filters, spend, trends
from spendlens.scope import Scope
from tests.rows import billing, day

DEC = Scope.of("2025-12-01", "2025-12-31")

row = st.fixed_dictionaries({
    "line_item_resource_id": st.sampled_from(["i-1", "i-2", " vol-3 ", "", None]),
    "resource_tags": st.sampled_from([None, {"user:Project": "a"}, {"user:Project": "B"}, {"user:Project": "  "}]),
    "line_item_unblended_cost": st.one_of(st.none(), st.decimals(min_value=-50, max_value=50, places=4)
                                          .map(float)),
    "line_item_usage_start_date": st.integers(min_value=1, max_value=31).map(day),
    "line_item_line_item_type": st.sampled_from(["Usage", "Fee", "Credit", None]),
})

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_inference_conserves_cost_and_rows(spark, rows):
    u = filters.usage_rows(billing(spark, rows), DEC)
    costed = [r for r in u.collect() if r.line_item_unblended_cost is not None]
    total = sum((r.line_item_unblended_cost for r in costed), Decimal(0))
    inferred = allocation.infer_projects(u).collect()
    assert len(inferred) == len(costed)
    assert sum((r.cost for r in inferred), Decimal(0)) == total
    by_project = allocation.cost_by_project(u).collect()
    assert sum((r.total_cost for r in by_project), Decimal(0)) == total
    assert sum(r.row_count for r in by_project) == len(costed)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_cent_rounding_and_totals(spark, rows):
    u = filters.usage_rows(billing(spark, rows), DEC)
    costs = [r.line_item_unblended_cost or Decimal(0) for r in u.collect()]
    cents = sum(int((c * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for c in costs)
    trend = sum(r.cost for r in trends.daily_cost_trend(u).collect())
    assert trend == Decimal(cents) / 100
    total = spend.total_cost(u).collect()[0].total_cost
    assert total == sum(costs, Decimal(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
