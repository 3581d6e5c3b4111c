"""Declared schemas of the input tables. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(28, 10)
STR_MAP = T.MapType(T.StringType(), T.StringType(), True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Billing line items as a cost-and-usage report delivers them (cost still raw double).
BILLING_RAW = _struct(
    ("identity_line_item_id", STR),
    ("line_item_usage_start_date", TS),
    ("bill_billing_period_start_date", TS),
    ("bill_payer_account_id", STR),
    ("line_item_usage_account_id", STR),
    ("line_item_usage_account_name", STR),
    ("line_item_line_item_type", STR),
    ("line_item_product_code", STR),
    ("line_item_resource_id", STR),
    ("line_item_usage_type", STR),
    ("line_item_availability_zone", STR),
    ("line_item_unblended_cost", T.DoubleType()),
    ("bill_billing_entity", STR),
    ("product_location", STR),
    ("product_region_code", STR),
    ("product", STR_MAP),
    ("resource_tags", STR_MAP),
    ("cost_category", STR_MAP),
)

# Columns a billing export may lack; they are added as typed NULLs.
BILLING_OPTIONAL = ("line_item_usage_account_name", "resource_tags", "cost_category")

RECOMMENDATION_COLUMNS = (
    "recommendation_id", "date", "last_refresh_timestamp", "account_id", "account_name",
    "region", "resource_arn", "action_type", "implementation_effort", "recommendation_source",
    "current_resource_type", "recommended_resource_type", "current_resource_summary",
    "recommended_resource_summary", "recommended_resource_details",
    "estimated_monthly_savings_after_discount", "estimated_monthly_savings_before_discount",
    "estimated_monthly_cost_after_discount", "estimated_monthly_cost_before_discount",
    "estimated_savings_percentage_after_discount", "recommendation_lookback_period_in_days",
    "restart_needed", "rollback_possible", "currency_code", "tags",
)
RECOMMENDATIONS = _struct(*[(c, STR) for c in RECOMMENDATION_COLUMNS])

CARBON = _struct(
    ("usage_period", STR), ("region_code", STR), ("product_code", STR),
    ("usage_account_id", STR), ("payer_account_id", STR),
    ("total_lbm_emissions_value", T.DoubleType()),
)

AUDIT_EVENTS = _struct(
    ("resource_arn", STR), ("resource_short", STR), ("eventname", STR),
    ("eventtime_parsed", TS), ("useridentity_arn", STR), ("sourceipaddress", STR),
    ("year", STR), ("month", STR), ("day", STR),
)

CREATION_MAP = _struct(
    ("resource_arn", STR), ("resource_short", STR), ("first_create", TS),
    ("sample_creator_arn", STR), ("sample_creator_username", STR), ("sample_creator_ip", STR),
    ("year", STR), ("month", STR), ("day", STR),
)

DELETION_MAP = _struct(
    ("resource_arn", STR), ("resource_short", STR), ("last_delete", TS),
    ("sample_deleter_arn", STR), ("sample_deleter_username", STR), ("sample_deleter_ip", STR),
    ("year", STR), ("month", STR), ("day", STR),
)

ACCOUNTS = _struct(("accountId", STR), ("roleArn", STR), ("name", STR), ("accountType", STR))
ACCOUNT_GRANTS = _struct(("userId", STR), ("accountId", STR))
PORTAL_USERS = _struct(("id", STR), ("groups", T.ArrayType(T.StringType(), True)))

SCHEMAS = {
    "recommendations": RECOMMENDATIONS,
    "carbon": CARBON,
    "audit_events": AUDIT_EVENTS,
    "creation_map": CREATION_MAP,
    "deletion_map": DELETION_MAP,
    "accounts": ACCOUNTS,
    "account_grants": ACCOUNT_GRANTS,
    "portal_users": PORTAL_USERS,
}
