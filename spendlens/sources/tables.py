"""Readers for the billing, recommendation, carbon, audit and access tables.

Each reader projects the declared schema, so later operators see stable
names and types, and Catalyst can still prune columns and push filters into
the Parquet scan. Optional tables that do not exist read as typed empty
frames; optional billing columns that do not exist become typed NULLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import ensure_utc
from spendlens.sources import schemas
from spendlens.sources.layouts import find_layouts, read_layout

CATALOG_PREFIX = "catalog:"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: ``<folder>/<name>.parquet``, or the catalog
    table ``<database>.<name>`` when ``tables_dir`` is ``catalog:<database>``."""
    if tables_dir.startswith(CATALOG_PREFIX):
        return f"{CATALOG_PREFIX}{tables_dir[len(CATALOG_PREFIX):]}.{name}"
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Parquet schemas and their files, by (application, location, modification time).
_LAYOUTS: dict[tuple[str, str, int], list[tuple[T.StructType, list[str]]]] = {}


def modified_at(spark: SparkSession, path: str) -> int | None:
    """Modification time of a file or folder location; None when it does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return fs.getFileStatus(jvm_path).getModificationTime()


def read_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """One frame for each layout of a table location's files; none when it does not exist.

    Mostly there is one. Where a column changed its type over time, files of
    different types cannot be read together. What Spark finds in the file footers
    is kept for the location and its modification time, so repeated jobs over
    the same files skip schema inference; a rewritten location is read again.
    Catalog tables keep their file listing and schema in the metastore.
    """
    if path.startswith(CATALOG_PREFIX):
        name = path[len(CATALOG_PREFIX):]
        return [spark.table(name)] if spark.catalog.tableExists(name) else []
    stamp = modified_at(spark, path)
    if stamp is None:
        return []
    key = (spark.sparkContext.applicationId, path, stamp)
    if key not in _LAYOUTS:
        _LAYOUTS[key] = find_layouts(spark, path)
    return [read_layout(spark, path, schema, files) for schema, files in _LAYOUTS[key]]


def _required(frames: list[DataFrame], path: str) -> list[DataFrame]:
    if not frames:
        raise FileNotFoundError(path)
    return frames


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _timestamp(col: Column, dtype: T.DataType) -> Column:
    # timestamp_ntz columns hold UTC wall-clock time; the session zone is UTC.
    return col.cast(T.TimestampType()) if isinstance(dtype, T.TimestampNTZType) else col


def _columns(source: T.StructType, schema: T.StructType, overrides: dict | None = None) -> list[Column]:
    """``schema``'s columns over a frame of ``source`` schema: present ones cast,
    absent ones typed NULLs. ``overrides`` (name -> function of the source
    column) convert in place of a cast."""
    present = {f.name: f.dataType for f in source.fields}
    overrides = overrides or {}
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = _timestamp(F.col(field.name), present[field.name])
            if field.name in overrides:
                src = overrides[field.name](src)
            elif present[field.name] != field.dataType:
                # Text that is no such value reads as NULL.
                src = src.try_cast(field.dataType)
        else:
            src = overrides.get(field.name, lambda c: c)(F.lit(None).cast(field.dataType))
        cols.append(src.alias(field.name))
    return cols


def project_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns, casting present ones and nulling absent ones."""
    return df.select(*_columns(df.schema, schema))


def read_table(spark: SparkSession, tables_dir: str, name: str, required: bool = True) -> DataFrame:
    """Read a declared table; an absent optional table is an empty typed frame."""
    ensure_utc(spark)
    schema = schemas.SCHEMAS[name]
    frames = read_layouts(spark, table_path(tables_dir, name))
    if not frames and not required:
        return spark.createDataFrame([], schema)
    return _union([project_schema(f, schema) for f in _required(frames, table_path(tables_dir, name))])


def conform_billing(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Conform raw billing rows to the declared schema, in one projection.

    Missing optional columns become typed NULLs, money becomes
    ``decimal(28,10)`` straight from the source type, so decimals stay exact
    (rounded half away from zero; text that is no number, non-finite and
    out-of-range values are NULL and add nothing), ``usage_date`` is the UTC day of the usage start, and ``has_tags``
    records whether the export carried a tag column at all. Columns named in
    ``keep`` pass through unchanged.
    """
    source = raw.schema
    names = set(source.names)
    has_tags = "resource_tags" in names
    cols = _columns(source, schemas.BILLING_RAW,
                    {"line_item_unblended_cost": lambda c: c.try_cast(schemas.MONEY)})
    # An ingested table is partitioned by usage_date; keeping that column lets
    # date filters prune partitions.
    usage_date = (F.col("usage_date").cast(T.DateType()) if "usage_date" in names
                  else F.to_date("line_item_usage_start_date"))
    return raw.select(*cols, usage_date.alias("usage_date"), F.lit(has_tags).alias("has_tags"), *(keep or []))


def read_billing_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan billing line items from a Parquet location or catalog table, unconformed.

    Files whose column types differ are brought to the declared raw types."""
    frames = billing_layouts(spark, path)
    return frames[0] if len(frames) == 1 else _union([project_schema(f, schemas.BILLING_RAW) for f in frames])


def billing_layouts(spark: SparkSession, path: str) -> list[DataFrame]:
    """Unconformed billing line items, one frame for each layout of the files."""
    ensure_utc(spark)
    return _required(read_layouts(spark, path), path)


def read_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan and conform the ``billing`` table of a folder of tables."""
    return _union([conform_billing(f) for f in billing_layouts(spark, table_path(tables_dir, "billing"))])


def read_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recommendations")


def read_carbon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions; a missing table gives no rows."""
    return read_table(spark, tables_dir, "carbon", required=False)


def read_lifecycle(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """``creation_map``, ``deletion_map`` or ``audit_events``; missing means empty."""
    if kind not in ("creation_map", "deletion_map", "audit_events"):
        raise ValueError(f"unknown lifecycle table: {kind}")
    return read_table(spark, tables_dir, kind, required=False)


def read_access(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """``accounts``, ``account_grants`` or ``portal_users``."""
    if kind not in ("accounts", "account_grants", "portal_users"):
        raise ValueError(f"unknown access table: {kind}")
    return read_table(spark, tables_dir, kind)
