"""Read Parquet files whose columns and column types changed over time."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T


def _reader(spark: SparkSession, root: str, files: list[str]) -> DataFrameReader:
    """Partition values stand in folder names below ``root``, also when single files are read."""
    return spark.read if files == [root] else spark.read.option("basePath", root)


def _common_schema(spark: SparkSession, root: str, files: list[str]) -> T.StructType | None:
    """All columns of the files; None when a column has different types in them.

    Spark reads the file footers in parallel.
    """
    try:
        return _reader(spark, root, files).option("mergeSchema", "true").parquet(*files).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" in str(error):
            return None
        raise


def find_layouts(spark: SparkSession, path: str) -> list[tuple[T.StructType, list[str]]]:
    """Group a location's files so that each column has one type in a group.

    Returns each group's schema and files; a location without conflicts is one
    group, whose only file is the location itself. Files are split in halves by
    name until a half agrees. Deliveries of one layout mostly follow each other
    by name, so that takes a few steps for each change of layout, not one for
    each file. A column that some files of a group lack is NULL there.
    """
    whole = _common_schema(spark, path, [path])
    if whole is not None:
        return [(whole, [path])]
    files = sorted(spark.read.format("binaryFile").load(path).inputFiles())
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    open_parts = [files[len(files) // 2:], files[:len(files) // 2]]
    while open_parts:
        part = open_parts.pop()
        schema = _common_schema(spark, path, part)
        if schema is None:
            open_parts += [part[len(part) // 2:], part[:len(part) // 2]]
        else:
            groups.setdefault(schema.json(), (schema, []))[1].extend(part)
    return list(groups.values())


def read_layout(spark: SparkSession, path: str, schema: T.StructType, files: list[str]) -> DataFrame:
    return _reader(spark, path, files).schema(schema).parquet(*files)
