"""Deal documents into shards of near-equal size while copies stay together.

Groups of equal texts go, largest first, to the shard with the least bytes so
far. Which of several equally large groups comes first makes no difference to
the shards' sizes. So Spark numbers all groups by size, and the driver only needs
to know how many groups there are of each size: it says how many of them each
shard takes.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.numbering import number_rows

ROW_BYTES = 16
ROWS_PER_CELL = 100_000

#: Null texts count as empty, so that both are one group.
_TEXT = "coalesce(text, '')"
_SIZE = f"cast(octet_length({_TEXT}) as long) + {ROW_BYTES}"
#: Equal for equal texts.
_KEY = {"h1": f"xxhash64({_TEXT})", "h2": f"hash(reverse({_TEXT}))"}


def _level(loads: np.ndarray, size: int, count: int) -> np.ndarray:
    """How many of ``count`` equal items each shard takes before fewer than one for each shard are left."""
    low, high = int(loads.min()) - 1, int(loads.min()) + size * count
    while low < high:  # the highest load up to which items can be added without running out of them
        middle = (low + high + 1) // 2
        if np.maximum(0, (middle - loads) // size + 1).sum() <= count:
            low = middle
        else:
            high = middle - 1
    return np.maximum(0, (low - loads) // size + 1)


def place_longest_first(counts: dict[int, int], shards: int) -> dict[int, Counter]:
    """Size -> how many items of that size each shard takes.

    Items go, largest first, to the least-loaded shard, the first one among equals.
    ``counts`` says how many items there are of each size.
    """
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size in sorted(counts, reverse=True):
        taken, left = Counter(), counts[size]
        if left > 4 * shards:
            loads = np.zeros(shards, np.int64)
            for load, shard in heap:
                loads[shard] = load
            several = _level(loads, size, left)
            taken.update(dict(enumerate(several.tolist())))
            left -= int(several.sum())
            heap = [(load, shard) for shard, load in enumerate((loads + several * size).tolist())]
            heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] += 1
        placed[size] = +taken
    return placed


def _deal(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` to rows with a ``size`` and the columns of ``_KEY``.

    The driver sees one row for each distinct size of a group. There are at most
    as many as the root of twice the corpus' bytes.
    """
    groups = rows.groupBy(*_KEY).agg(F.sum("size").alias("bytes"))
    groups = number_rows(groups, [F.desc("bytes"), F.col("h1"), F.col("h2")], "place")
    sizes = {r.bytes: (r.first, r.n) for r in groups.groupBy("bytes").agg(F.min("place").alias("first"), F.count("*").alias("n")).collect()}
    placed = place_longest_first({size: n for size, (_, n) in sizes.items()}, shards)
    # Each shard takes consecutive groups of a size, up to the place in ``ends``.
    table = [(size, (sizes[size][0] - 1 + np.cumsum(list(taken.values()))).tolist(), list(taken)) for size, taken in placed.items()]
    table = rows.sparkSession.createDataFrame(table, "bytes long, ends array<long>, shards array<int>")
    dealt = groups.join(table, "bytes").select(*_KEY, F.expr("shards[size(filter(ends, last -> last < place))]").alias("shard"))
    return rows.join(dealt, list(_KEY))


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Add a ``shard`` column to ``docs``, keeping all of its other columns and rows.

    Rows with equal texts get one shard; null and empty texts are one group. A
    group larger than a fair share stays whole and has a shard of its own. The
    size of a row is its text's UTF-8 bytes plus 16. A ``shard`` column that is
    already there is replaced. No rows give no rows. Texts are shuffled once, to
    meet their group's shard; adaptive execution splits a text with very many copies.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "shard"]).alias("row"),
                        F.expr(_SIZE).alias("size"), *[F.expr(e).alias(name) for name, e in _KEY.items()])
    return _deal(keyed, shards).select("row.*", "shard")


def number_slots(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` of every document.

    Slots count up from 0 without gaps in each shard. Rows are numbered within
    cells of about 100,000 rows and cells are then added up, so no task orders a
    whole shard. ``law`` is ``bytes``: sizes are near equal. ``grown_shard`` is
    null, since one more shard would move rows between the others.
    """
    rows = _deal(docs.select("doc_id", F.expr(_SIZE).alias("size"), F.expr(f"crc32({_TEXT})").alias("text_crc32"),
                             *[F.expr(e).alias(name) for name, e in _KEY.items()]), shards).drop(*_KEY)
    cells = 1 + docs.count() // (shards * ROWS_PER_CELL)
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    counts = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = counts.selectExpr("shard", "cell", "sum(n) over (partition by shard order by cell) - n as before")
    numbered = rows.selectExpr("*", "row_number() over (partition by shard, cell order by doc_id, text_crc32, size) - 1 as place")
    return numbered.join(before, ["shard", "cell"]).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' as law", "shard", "before + place as slot", "cast(null as int) as grown_shard")
