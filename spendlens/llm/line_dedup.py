"""Remove passages of three or more lines, and whole shorter texts, that already stand earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import materialize

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """Two hashes of every run of three consecutive lines, with its place; a shorter text is one run.

    Lines that a short text lacks are null and leave the hashes as they are, so
    it equals neither a run of three lines nor a text with more or fewer lines.
    """
    def hashed(i):
        lines = [F.get("lines", i + k) for k in range(WINDOW)]
        return F.when(F.trim(F.concat_ws("", *lines)) != "", F.struct(F.xxhash64(*lines).alias("h1"), F.hash(*reversed(lines)).alias("h2")))

    lines = docs.where("text is not null").select("row", "doc_id", F.split("text", "\n").alias("lines"))
    last = F.greatest(F.size("lines") - WINDOW, F.lit(0))
    runs = lines.select("row", "doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), last), hashed)).alias("line", "h"))
    return runs.where("h is not null").select(
        "row", F.struct(F.isnull("doc_id"), "doc_id", "row", "line").alias("at"), "line", "h.h1", "h.h2")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop lines covered by a three-line window that occurs earlier.

    Occurrences are ordered by ``doc_id`` and line; rows without an id come last,
    and of rows with equal ids the one read first. All lines that a later
    occurrence covers go; overlapping windows merge, so a repeated passage of
    any length from three lines on goes whole. Every removed line still stands
    somewhere earlier. Returns the input's ``doc_id``, the remaining ``text``,
    ``n_lines`` before and ``n_removed``.

    A text of one or two lines is one window of its own: it goes whole if an
    earlier text equals it, and stays if it is only part of one. Windows of blank
    lines are not compared; a null text stays null with no lines. Other columns
    are ignored.
    """
    # Ids can be null or repeated, so rows get a number, which must not change when a task is repeated.
    docs = materialize(docs.sparkSession, docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "numbered-texts")
    windows = _windows(docs)
    first = windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("at").alias("first")).where("n > 1")
    later = windows.join(first, ["h1", "h2"]).where(F.col("at") > F.col("first"))
    covered = later.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set(
        F.array(*[F.col("line") + k for k in range(WINDOW)])))).alias("covered"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))
    # The outer array hands the lines over as one value, so a text is split once and not for every line.
    rest = F.transform(F.array(lines), lambda split: F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))[0]
    return docs.join(covered, "row", "left").select(
        "doc_id", F.when(F.col("covered").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("n_removed"))
