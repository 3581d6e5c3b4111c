"""Link texts whose sets of five-word shingles are similar, and group them.

A prefix join: shingles are put in one global order, frequent ones last, and two
similar sets must then share shingles among their first ones. A text with
frequent shingles in its prefix takes a longer prefix and in return must share
more of it, which keeps candidates few where single shingles say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.text_hashes import SPACED, hash_words, mix, shingles, text_slices
from spendlens.session import materialize

PERCENT = 75
#: Shingles that a task sees this often are counted; up to so many of the most frequent ones are ordered last.
SEEN_OFTEN = 3
FREQUENT_SHINGLES = 1_000_000
#: A text must share at most so many shingles of its prefix before a pair is verified.
MOST_MATCHES = 8
#: Sets are compared with leaders until a turn adds less than this part of all links.
FEW_LINKS = 20
#: What verifying one pair costs, in rows of the prefix join.
VERIFY_COST = 4.0
#: The short form of a set's parity marks: so many 64-bit numbers.
MARKS = 16



def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The row and the sorted distinct shingles of every text."""
    for first, data, offsets in text_slices(texts):
        words, _, edges = hash_words(data, offsets, SPACED)
        for row in range(len(edges) - 1):
            yield first + row, shingles(words[edges[row]:edges[row + 1]])


def _set_id(tokens: np.ndarray) -> int:
    """An id that equal sets share."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64)], np.uint64) + np.uint64(len(tokens)))[0].astype(np.int64))


def _marks(tokens: np.ndarray) -> np.ndarray:
    """A bit for each class of shingles: whether the set holds an odd number of that class.

    Where the bits of two sets differ, one of them holds a shingle that the other lacks.
    There are about as many classes as shingles, a power of two, so larger sets are
    told apart as well as small ones. Marks fold to fewer classes by exclusive or.
    """
    classes = max(64 * MARKS, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else 64 * MARKS
    odd = np.bincount((tokens % np.uint64(classes)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fold(marks: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_xor.reduce(marks.reshape(-1, size), axis=0)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document, and then one for every shingle that this task has seen often.

    Of documents with equal sets, the first that the task meets has the marks.
    """
    names = ["doc_id", "n_shingles", "set_id", "marks", "all_marks", "token", "seen"]
    common, held, size, done = [], [], 0, set()

    def often() -> tuple[np.ndarray, np.ndarray]:
        tokens, counts = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
        return tokens[counts >= SEEN_OFTEN], counts[counts >= SEEN_OFTEN]

    for batch in batches:
        n, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        marks, all_marks = [None] * batch.num_rows, [None] * batch.num_rows
        for row, tokens in _sets(batch.column(1)):
            n[row], ids[row] = len(tokens), _set_id(tokens)
            if ids[row] not in done:  # copies say nothing about how common a shingle is
                done.add(ids[row])
                every = _marks(tokens)
                marks[row], all_marks[row] = _fold(every, MARKS), every.tobytes()
                held.append(tokens)
                size += len(tokens)
            if size > 2_000_000:
                common.append(often())
                held, size = [], 0
        none = pa.nulls(batch.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ids), pa.array(marks, pa.list_(pa.int64())),
                                          pa.array(all_marks, pa.binary()), none, none], names)
    for tokens, counts in [*common, often()]:
        none = pa.nulls(len(tokens), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(tokens), pa.list_(pa.int64())), pa.nulls(len(tokens), pa.binary()),
                                          pa.array(tokens.view(np.int64)), pa.array(counts.astype(np.int64))], names)


class PrefixOrder:
    """The global order of shingles: by how often they were seen, then by hash."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, percent: int):
        order = np.argsort(tokens)
        self.tokens, self.counts, self.percent = tokens[order], counts[order], percent

    def prefix(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """The prefix to index, and how many of its shingles a similar set must share.

        For every length the cost is estimated as the index entries it meets,
        plus the pairs that can share enough of it. The cheapest is taken.
        """
        n = len(tokens)
        seen = np.ones(n)
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
            seen = np.where(self.tokens[at] == tokens, self.counts[at], 1)
            if seen.max() > 1:
                order = np.lexsort((tokens, seen))
                tokens, seen = tokens[order], seen[order]
        least = -(-n * self.percent // 100)  # shingles that any similar set shares with this one
        matches = np.arange(1, min(MOST_MATCHES, least) + 1)
        met = np.cumsum(seen)[n - least + matches - 1]
        best = int(np.argmin(met + VERIFY_COST * (met - (n - least + matches)) / matches))
        return tokens[:n - least + matches[best]], int(matches[best])


def _index(docs: DataFrame, order: PrefixOrder) -> DataFrame:
    """A row for every shingle in the prefix of every distinct set."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        names = ["token", "set_id", "n", "matches", "place"]
        for batch in batches:
            parts = []
            for _, tokens in _sets(batch.column(0)):
                if len(tokens) and (set_id := _set_id(tokens)) not in done:
                    done.add(set_id)
                    prefix, matches = order.prefix(tokens)
                    parts.append((prefix, set_id, len(tokens), matches))
            if parts:
                sizes = [len(p[0]) for p in parts]
                columns = [np.concatenate([p[0] for p in parts]).view(np.int64)] + [
                    np.repeat(np.array([p[k] for p in parts], kind), sizes) for k, kind in ((1, np.int64), (2, np.int32), (3, np.int32))]
                columns.append(np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("text").mapInArrow(index, "token long, set_id long, n int, matches int, place int")


def _early_in_both(n: np.ndarray, matches: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """The rule of ``_possible`` for pairs of entries, without their groups. Each array has a column for every pair."""
    both = n.sum(axis=0, dtype=np.int64)
    least = -(-percent * both // (100 + percent))
    return (100 * n.min(axis=0).astype(np.int64) >= percent * n.max(axis=0).astype(np.int64)) & (place < n - least + matches.min(axis=0)).all(axis=0)


def _shared(entries: DataFrame, percent: int) -> DataFrame:
    """Entries whose shingle more than one set has, with the least of these sets as ``leader``.

    Most shared shingles are in two sets only. These are left out where the two
    cannot be similar, by their sizes and the shingle's places in them.
    Reads entries sorted by shingle as a stream, so a frequent one needs no more
    memory than a rare one.
    """
    names = ["token", "set_id", "n", "matches", "place", "leader", "leader_n"]

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, leader, open_run = None, None, False
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                columns = [np.r_[h, c] for h, c in zip(held, columns)]
            token, set_id, n = columns[:3]
            if not len(token):
                continue
            # Copies of a set from different tasks are one entry.
            keep = np.r_[True, (token[1:] != token[:-1]) | (set_id[1:] != set_id[:-1])]
            columns = [c[keep] for c in columns]
            token, set_id, n = columns[:3]
            new = np.r_[True, token[1:] != token[:-1]]
            head = np.maximum.accumulate(np.where(new, np.arange(len(token)), 0))
            lead, lead_n = set_id[head], n[head]
            if open_run:  # the held entry goes on a run whose first ones are out
                run = head == 0
                lead, lead_n = np.where(run, leader[0], lead), np.where(run, leader[1], lead_n)
            starts = new.copy()
            starts[0] = not open_run
            single = starts & np.r_[new[1:], True]
            ready = ~single
            ready[-1] = False
            two = np.flatnonzero(starts[:-2] & ~new[1:-1] & new[2:]) + np.array([[0], [1]])
            ready[two[:, ~_early_in_both(*(c[two] for c in columns[2:]), percent)]] = False
            yield pa.RecordBatch.from_arrays([pa.array(c[ready]) for c in (*columns, lead, lead_n)], names)
            held, leader = [c[-1:] for c in columns], (lead[-1], lead_n[-1])
            open_run = bool(not single[-1])
        if held is not None and open_run:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*held, np.array([leader[0]]), np.array([leader[1]], np.int32))], names)

    return entries.repartition("token").sortWithinPartitions("token", "set_id").mapInArrow(
        share, "token long, set_id long, n int, matches int, place int, leader long, leader_n int")


#: Bits of the filter that leaves out texts in no pair before others are shuffled: at most 262,144 rows of 64 bits.
FILTER_BITS = 1 << 24


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` in ``wanted (doc_id)`` and few others: those whose hash meets one of them in a bitmap of fixed size."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    row, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    bits = wanted.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return docs.join(F.broadcast(bits), row == F.col("row")).where(F.bit_get("bits", bit) == 1).select(*docs.columns)


#: Rows with two sets in them that go to Python at once.
PAIR_BATCH = 1_000


def _most_met(met: DataFrame) -> DataFrame:
    counts = met.groupBy("set_id", "leader").count()
    return counts.groupBy(F.col("set_id").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))


def _grouped(spark: SparkSession, entries: DataFrame, links: DataFrame) -> DataFrame:
    """``entries`` with the group that ``links`` give their set."""
    grouped = connected_components(spark, links)
    return materialize(spark, entries.join(grouped, entries.set_id == grouped.node, "left").selectExpr(
        "token", "set_id", "n", "matches", "place", "coalesce(component, set_id) component"), "grouped-shingles")


def _between_groups(entries: DataFrame) -> DataFrame:
    """``entries`` of shingles that more than one group has."""
    mixed = entries.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return entries.join(mixed.select("token"), "token")


def _possible(percent: int) -> str:
    """Whether entries ``l`` and ``r`` of one shingle can be of similar sets that are in different groups."""
    # Similar sets of these sizes share at least so many shingles, the first of them this early in both prefixes.
    least = f"ceil({percent}L * (l.n + r.n) / {100 + percent})"
    early = " and ".join(f"{x}.place < {x}.n - {least} + least(l.matches, r.matches)" for x in ("l", "r"))
    return f"l.token = r.token and l.component <> r.component and 100L * least(l.n, r.n) >= {percent}L * greatest(l.n, r.n) and {early}"


def _met_leaders(entries: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of each set with the leaders of its shingles: at most one for an entry. Every shingle picks its leader at random, anew in each turn."""
    order = F.xxhash64("set_id", "token", F.lit(turn))
    leaders = entries.groupBy("token").agg(*[F.min_by(c, order).alias(c) for c in ("set_id", "n", "matches", "place", "component")])
    met = entries.alias("l").join(leaders.alias("r"), F.expr(_possible(percent)))
    return met.select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b")).distinct()


def _may_be_similar(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose marks alone prove them too different."""
    def close(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for left, right, total in columns:
            out = []
            for x, y, n in zip(left, right, total):
                x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
                size = min(len(x), len(y))
                apart = int(np.bitwise_count((_fold(x, size) ^ _fold(y, size)).view(np.uint64)).sum())
                out.append((100 + percent) * apart <= (100 - percent) * n)
            yield pd.Series(out, dtype=bool)

    left, right = marks.selectExpr("set_id a", "all_marks x", "n_shingles n"), marks.selectExpr("set_id b", "all_marks y", "n_shingles m")
    return pairs.join(left, "a").join(right, "b").where(F.pandas_udf(close, "boolean")("x", "y", F.expr("n + m"))).select("a", "b")


def _verify(spark: SparkSession, docs: DataFrame, members: DataFrame, marks: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Of ``pairs (a, b)`` of sets, those that are similar, compared shingle by shingle unless their marks rule it out."""
    pairs = materialize(spark, _may_be_similar(pairs, marks, percent), "pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct()
    one_each = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = materialize(spark, one_each.join(needed, one_each.set_id == needed.a, "left_semi"), "compared-sets")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for set_id, (_, tokens) in zip(batch.column(0).to_pylist(), _sets(batch.column(1))):
                if set_id not in done:  # rows can share an id
                    done.add(set_id)
                    ids.append(set_id)
                    sets.append(tokens.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["set_id", "tokens"])

    sets = _only(docs, wanted).join(wanted, "doc_id").select("set_id", "text").mapInArrow(spell, "set_id long, tokens binary")

    def similar(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in columns:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pd.Series(out, dtype=bool)

    left, right = sets.selectExpr("set_id a", "tokens x"), sets.selectExpr("set_id b", "tokens y")
    found = pairs.join(left, "a").join(right, "b").where(F.pandas_udf(similar, "boolean")("x", "y")).select("a", "b")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, PAIR_BATCH)
    try:
        return materialize(spark, found, "links")
    finally:
        spark.conf.set(batch, before)


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of distinct five-word shingles have an
    intersection of at least ``percent`` of their union. ``component_id`` is the
    least ``doc_id`` reachable by links. A text with fewer than five words has its
    whole sequence as one shingle. One without words, or null, has none and links
    with nothing. Documents with equal sets are compared as one. Other columns
    are ignored.

    Candidates come in steps. First each set is compared with one other: the
    leader of most of its shared shingles. Sets still apart are then compared
    with a leader for each of their shingles, in turns with new leaders until
    that finds few links. This joins large groups of near copies without listing
    their pairs. Then pairs that are still in different groups are taken from all
    shared shingles. So every link between groups is found.

    The result is groups, not links: pairs already in one group are not compared,
    so neither the links within a group nor their number are known.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    scan = materialize(spark, docs.mapInArrow(
        _scan, "doc_id long, n_shingles long, set_id long, marks array<long>, all_marks binary, token long, seen long"), "shingle-counts")
    members = scan.where("doc_id is not null").select("doc_id", "n_shingles", "set_id")
    frequent = scan.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen")).orderBy(
        F.desc("seen"), "token").limit(FREQUENT_SHINGLES).toPandas()
    order = PrefixOrder(frequent["token"].to_numpy(np.int64).view(np.uint64), frequent["seen"].to_numpy(np.int64), percent)
    marks = materialize(spark, scan.where("marks is not null").select("set_id", "n_shingles", "marks", "all_marks").dropDuplicates(["set_id"]), "marks")

    entries = materialize(spark, _shared(_index(docs, order), percent), "shared-shingles")
    met = entries.where(f"set_id <> leader and 100L * least(n, leader_n) >= {percent}L * greatest(n, leader_n)")
    links = _verify(spark, docs, members, marks, _most_met(met), percent)
    known, new, turn = links.count(), None, 0
    while new is None or new * FEW_LINKS > known:
        met = _met_leaders(_grouped(spark, entries, links), percent, turn)
        more = _verify(spark, docs, members, marks, met, percent)
        new, turn = more.count(), turn + 1
        known, links = known + new, links.union(more)
    entries = _between_groups(_grouped(spark, entries, links)).join(marks.select("set_id", "marks"), "set_id")
    left, right = entries.alias("l"), entries.alias("r")
    # They differ in at most so many shingles, and in at least as many as their marks do.
    apart = " + ".join(f"bit_count(l.marks[{i}] ^ r.marks[{i}])" for i in range(MARKS))
    close = f"{100 + percent}L * ({apart}) <= {100 - percent}L * (l.n + r.n)"
    pairs = left.join(right, F.expr(f"{_possible(percent)} and l.set_id < r.set_id and {close}"))
    pairs = pairs.groupBy(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"), F.expr("least(l.matches, r.matches)").alias("matches")).count()
    more = _verify(spark, docs, members, marks, pairs.where("count >= matches").select("a", "b"), percent)
    grouped = connected_components(spark, links.union(more))

    first = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")).join(
        grouped, F.col("set_id") == F.col("node"), "left").selectExpr("set_id", "first", "coalesce(component, set_id) component")
    ids = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(ids, "component").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the document of least id of every near-duplicate group; all columns stay.

    Rows are told apart by id and text together, so ids can be null or repeated.
    A null id comes after all others, and of rows with equal id and text one
    stays. Texts without words are in no group and all stay.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(doc_id, "text").alias("key")
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), percent).where("n_shingles > 0")
    groups = materialize(docs.sparkSession, groups.groupBy(F.col("doc_id").alias("key"), "component_id").count(), "groups")
    ids = docs.select(key, doc_id.alias("id")).distinct()
    first = groups.join(ids, "key").groupBy("component_id").agg(F.min_by("key", F.struct(F.isnull("id"), "id", "key")).alias("key"))
    rows = docs.select(key, F.struct("*").alias("doc")).join(groups.join(first, "key", "left_anti"), "key", "left_anti")
    repeated = groups.where("count > 1").select("key")
    if not repeated.isEmpty():
        rows = rows.join(repeated, "key", "left_anti").union(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return rows.select("doc.*")
