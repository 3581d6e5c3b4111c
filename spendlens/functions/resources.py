"""Resource identity and type rules for billing resource ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import after_last, col, contains_any, nonblank

RESOURCE_ID = "line_item_resource_id"


def resource_key(rid: str | Column = RESOURCE_ID, line_item: str | Column = "identity_line_item_id") -> Column:
    """Trimmed resource id; the line-item id stands in when it is NULL or blank."""
    return F.coalesce(nonblank(rid), col(line_item))


def short_id(key: str | Column) -> Column:
    """Text after the last '/', or the whole key."""
    return after_last(key, "/")


def canonical_id(rid: str | Column = RESOURCE_ID) -> Column:
    """After the last '/', else after the last ':'; the raw id when that is empty."""
    rid = col(rid)
    tail = (F.when(F.instr(rid, "/") > 0, after_last(rid, "/"))
            .when(F.instr(rid, ":") > 0, after_last(rid, ":")))
    return F.coalesce(F.nullif(tail, F.lit("")), rid)


# Billing resource types by id prefix, checked in this order after the ARN rule.
BILLING_PREFIX_TYPES = [("i-", "ec2-instance"), ("vol-", "ebs-volume"),
                        ("snap-", "ebs-snapshot"), ("nat-", "natgateway")]


def billing_type(rid: str | Column = RESOURCE_ID) -> Column:
    """ARN field 6 up to '/', else a type from the id prefix, else other."""
    rid = col(rid)
    out = F.when(F.instr(rid, ":") > 0,
                 F.split_part(F.split_part(rid, F.lit(":"), F.lit(6)), F.lit("/"), F.lit(1)))
    for prefix, name in BILLING_PREFIX_TYPES:
        out = out.when(rid.startswith(prefix), F.lit(name))
    return out.otherwise(F.lit("other"))


# Owner-view type rules: case-sensitive substrings, first match wins.
OWNER_TYPE_RULES = [(["ec2", "i-"], "EC2"), (["rds"], "RDS"), (["s3"], "S3"),
                    (["lambda"], "Lambda"), (["natgateway"], "NAT Gateway"), (["route53"], "Route 53")]


def owner_type(rid: str | Column) -> Column:
    rid = col(rid)
    out = None
    for needles, name in OWNER_TYPE_RULES:
        cond = contains_any(rid, needles)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("Other"))


# Project-view type rules on the lower-cased id: (substrings, prefixes, type).
PROJECT_TYPE_RULES = [(["ec2"], ["i-"], "EC2"), (["rds"], ["db-"], "RDS"),
                      (["s3", "bucket"], [], "S3"), (["lambda", "function"], [], "Lambda"),
                      (["nat"], [], "NAT Gateway"), (["route53", "hostedzone"], [], "Route 53")]


def project_type(rid: str | Column) -> Column:
    low = F.lower(col(rid))
    out = None
    for needles, prefixes, name in PROJECT_TYPE_RULES:
        cond = contains_any(low, needles)
        for prefix in prefixes:
            cond = cond | F.coalesce(low.startswith(prefix), F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("Other"))


# Inventory display types by id prefix; other ids show their product code.
INVENTORY_PREFIX_TYPES = [("i-", "EC2 Instance"), ("vol-", "Volume"), ("snap-", "Snapshot"),
                          ("nat-", "NAT Gateway"), ("eni-", "Network Interface")]


def inventory_type(rid: str | Column, product_code: str | Column) -> Column:
    rid = col(rid)
    out = None
    for prefix, name in INVENTORY_PREFIX_TYPES:
        cond = rid.startswith(prefix)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(col(product_code))


def display_name(rid: str | Column) -> Column:
    """Text after the last '/' or ':' of the id."""
    return F.regexp_extract(col(rid), r"([^/:]*)$", 1)


def resource_label(rid: str | Column) -> Column:
    """Readable name of a resource: for an ARN its sixth ':'-field, with
    ``type/name`` shown as ``Type: name``; other ids unchanged."""
    rid = col(rid)
    field = F.split_part(rid, F.lit(":"), F.lit(6))
    kind = F.substring_index(field, "/", 1)
    name = F.substr(field, F.instr(field, "/") + 1)
    typed = F.concat(F.upper(F.substr(kind, F.lit(1), F.lit(1))), F.substr(kind, F.lit(2)), F.lit(": "), name)
    return F.when(rid.startswith("arn:aws:"), F.when(F.instr(field, "/") > 0, typed).otherwise(field)).otherwise(rid)
