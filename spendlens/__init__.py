"""spendlens: cloud-billing analytics as Spark DataFrame jobs.

Spend breakdowns, tag-based allocation, trends and anomalies, a resource
inventory built from billing and audit events, savings recommendations and
carbon reports. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and pushes filters for
the whole job.
"""

__version__ = "0.1.0"
