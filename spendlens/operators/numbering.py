"""Number all rows of a table in a given order, in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import materialize

# Bits of Spark's increasing ids that count rows within a partition.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place in ``order``, counted from 1.

    Rows are dealt to tasks by ranges of the order and sorted there. A row's
    number is its place in its own range plus the row counts of the ranges
    before, so no task sees all rows; only the counts, one per range, are added
    up in one place. End the order with a unique column: rows that tie in
    all of it land in one range and take any order among themselves. The
    sorted rows are written to the shared folder, which keeps their numbers
    the same when a lost executor makes Spark repeat work.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    rows = materialize(df.sparkSession, sorted_rows, "sorted_rows").withColumn("_range", F.shiftright("_id", _ROW_BITS))
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    place = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return rows.join(F.broadcast(before), "_range").select(*df.columns, place.alias(name))
