"""Small hand-built input rows for unit tests; ids and account numbers are made up."""

from __future__ import annotations

import datetime as dt

from spendlens.sources import schemas
from spendlens.sources.tables import conform_billing

_DEFAULTS = {
    "identity_line_item_id": None, "line_item_usage_start_date": dt.datetime(2025, 12, 10, 12),
    "bill_billing_period_start_date": dt.datetime(2025, 12, 1), "bill_payer_account_id": "000000000009",
    "line_item_usage_account_id": "000000000001", "line_item_usage_account_name": "alpha",
    "line_item_line_item_type": "Usage", "line_item_product_code": "AmazonEC2", "line_item_resource_id": "i-1",
    "line_item_usage_type": "BoxUsage:t3.micro", "line_item_availability_zone": None,
    "line_item_unblended_cost": 1.0, "bill_billing_entity": "AWS", "product_location": "US East (Ohio)",
    "product_region_code": "us-east-2", "product": None, "resource_tags": None, "cost_category": None,
}


def raw_billing(spark, rows: list[dict]):
    """Raw billing frame; each row overrides the defaults; ids are generated."""
    data = []
    for i, r in enumerate(rows):
        row = dict(_DEFAULTS, identity_line_item_id=f"li-{i}")
        row.update(r)
        data.append(tuple(row[f.name] for f in schemas.BILLING_RAW.fields))
    return spark.createDataFrame(data, schemas.BILLING_RAW)


def billing(spark, rows: list[dict]):
    return conform_billing(raw_billing(spark, rows))


def day(d: int, month: int = 12, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, month, d, hour)
