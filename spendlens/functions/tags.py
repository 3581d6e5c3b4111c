"""Owner, project, organizational unit and category from tag and category maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import nonblank

# Tag keys that may hold a resource's owner, in order of preference.
OWNER_KEYS = ["user_owner", "user_name", "user:Owner", "user:owner"]
PROJECT_KEY = "user:Project"
# The chat form looks at this key before the project key.
CHAT_PROJECT_KEYS = ["user_project", "user:Project"]
OU_KEY = "a_w_s_organization"
CATEGORY_KEY = "product_category"
UNCATEGORIZED = "Uncategorized"


def tag(key: str, column: str = "resource_tags") -> Column:
    """Raw tag value (NULL for a NULL map or a missing key; keys are case-sensitive)."""
    return F.try_element_at(F.col(column), F.lit(key))


def first_tag(keys: list[str], column: str = "resource_tags") -> Column:
    """First non-blank trimmed value among ``keys``."""
    return F.coalesce(*[nonblank(tag(k, column)) for k in keys])


def owner() -> Column:
    return first_tag(OWNER_KEYS)


def project() -> Column:
    return nonblank(tag(PROJECT_KEY))


def chat_project() -> Column:
    return F.coalesce(first_tag(CHAT_PROJECT_KEYS), F.lit("Untagged"))


def ou() -> Column:
    """Organizational unit from the cost category map, untrimmed."""
    return F.coalesce(tag(OU_KEY, "cost_category"), F.lit(UNCATEGORIZED))


def category() -> Column:
    """Product category from the cost category map, untrimmed."""
    return F.coalesce(tag(CATEGORY_KEY, "cost_category"), F.lit(UNCATEGORIZED))
