"""Find and cut passages of benchmark items from training texts with an FM-index.

Texts are gathered into shards. Each shard's words become one sequence of
symbols, indexed by its Burrows-Wheeler transform in a wavelet matrix. Every run
of ten benchmark words is searched backwards in the index, and sampled suffix
positions tell where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text_hashes import ALPHANUMERIC, hash_words, text_slices
from spendlens.session import materialize

WINDOW = 10
SHARD_BYTES = 16 << 20
#: Benchmark items are searched in blocks of about this many bytes of text.
BLOCK_BYTES = 32 << 20
SAMPLED_EVERY = 8


class WaveletMatrix:
    """Counts of any symbol before any place of a sequence, in one step per bit."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit & 1).astype(bool)
            words = np.packbits(ones, bitorder="little")
            words = np.concatenate([words, np.zeros(16 - len(words) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((bit, words, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the place beside it."""
        start, stop = np.zeros_like(places), places
        for bit, words, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            moved = []
            for at in (start, stop):
                ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                moved.append(np.where(one, zeros + ones, at - ones))
            start, stop = moved
        return stop - start


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in order; each 0 counts as a symbol of its own.

    The sorted length doubles in each round, and only suffixes that still tie
    with others are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.where(sorted_symbols == 0, np.arange(n), np.searchsorted(sorted_symbols, sorted_symbols))
    tied = order[sorted_symbols > 0]
    width = 1
    while len(tied):
        following = np.where(tied + width < n, rank[np.minimum(tied + width, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + following
        turn = np.argsort(key, kind="stable")
        tied, key = tied[turn], key[turn]
        group = rank[tied]
        at = np.arange(len(tied))
        first_of_group = np.r_[True, group[1:] != group[:-1]]
        first_of_key = np.r_[True, key[1:] != key[:-1]]
        place = group + at - np.maximum.accumulate(np.where(first_of_group, at, 0))
        rank[tied] = np.maximum.accumulate(np.where(first_of_key, place, 0))
        tied = tied[~(first_of_key & np.r_[first_of_key[1:], True])]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


class FMIndex:
    """Full-text index of a sequence of symbols in which 0 separates stretches."""

    def __init__(self, symbols: np.ndarray):
        suffixes = sort_suffixes(symbols)
        self.last = symbols[suffixes - 1]
        self.ranks = WaveletMatrix(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        # Also sampled at the start of a stretch, so that no walk crosses a separator.
        self.sampled = (suffixes % SAMPLED_EVERY == 0) | (self.last == 0)
        self.sample_at = np.cumsum(self.sampled) - 1
        self.places = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of the index that begin with each phrase, as first and end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for k in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= k) & (low < high))
            symbol = phrases[live, lengths[live] - k]
            known = symbol < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence each row's suffix starts: walk back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            at = rows[walking]
            rows[walking] = self.first[self.last[at]] + self.ranks.rank(self.last[at], at)
            steps[walking] += 1
        return self.places[self.sample_at[rows]] + steps


class Phrases:
    """All runs of ten consecutive words of benchmark items; a shorter item is one run."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        runs: dict[bytes, set[str]] = {}
        for item, text in items:
            for _, data, offsets in text_slices(pa.array([text], pa.string())):
                words = hash_words(data, offsets, ALPHANUMERIC)[0]
                width = min(window, len(words))
                for i in range(len(words) - width + 1 if width else 0):
                    runs.setdefault(words[i:i + width].tobytes(), set()).add(item)
        self.items = list(runs.values())
        words = [np.frombuffer(r, np.uint64) for r in runs]
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.symbols = np.zeros((len(words), window), np.int64)
        for row, w in zip(self.symbols, words):
            row[:len(w)] = np.searchsorted(self.vocabulary, w) + 1

    def encode(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words; 0 for those that no benchmark item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


def _find(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[str]]], dict[int, np.ndarray]]:
    """Words of each text; for texts with hits, the hit words' indexes with items, and the byte spans of merged hits."""
    n_words = np.zeros(len(texts), np.int64)
    kept_symbols, kept_rows, kept_words, kept_starts, sizes = [], [], [], [], []
    least = int(phrases.lengths.min(initial=WINDOW))
    for first, data, offsets in text_slices(texts):
        words, starts, edges = hash_words(data, offsets, ALPHANUMERIC)
        n_words[first:first + len(edges) - 1] = np.diff(edges)
        if not len(words) or not len(phrases.items):
            continue
        symbols = phrases.encode(words)
        # Stretches of benchmark words within a text; one shorter than every phrase can't hold any.
        new = np.r_[True, (symbols[1:] == 0) | (symbols[:-1] == 0)]
        new[edges[:-1][edges[:-1] < len(words)]] = True
        heads = np.flatnonzero(new)
        lengths = np.diff(np.r_[heads, len(words)])
        long = (lengths >= least) & (symbols[heads] > 0)
        keep = np.repeat(long, lengths)
        row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        # A separator before each stretch.
        gaps = np.cumsum(np.r_[0, lengths[long]])[:-1]
        kept_symbols.append(np.insert(symbols[keep], gaps, 0))
        kept_rows.append(np.insert(row[keep] + first, gaps, -1))
        kept_words.append(np.insert((np.arange(len(words)) - edges[row])[keep], gaps, -1))
        kept_starts.append(np.insert((starts - offsets[row])[keep], gaps, -1))
    if not kept_symbols or not sum(map(len, kept_symbols)):
        return n_words, {}, {}
    symbols, rows, words, starts = map(np.concatenate, (kept_symbols, kept_rows, kept_words, kept_starts))
    index = FMIndex(np.append(symbols, 0))
    low, high = index.search(phrases.symbols, phrases.lengths)
    found = np.flatnonzero(high > low)
    count = (high - low)[found]
    phrase = np.repeat(found, count)
    places = index.locate(np.repeat(low[found], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, places, 1)
    np.add.at(covered, places + phrases.lengths[phrase], -1)
    hit = np.flatnonzero(np.cumsum(covered)[:-1] > 0)
    items: dict[int, set[str]] = {}
    for row, p in set(zip(rows[places].tolist(), phrase.tolist())):
        items.setdefault(row, set()).update(phrases.items[p])
    cuts = np.flatnonzero(np.diff(rows[hit])) + 1
    hits = {int(rows[part[0]]): (words[part], items[int(rows[part[0]])]) for part in np.split(hit, cuts) if len(part)}
    return n_words, hits, {int(rows[part[0]]): starts[part] for part in np.split(hit, cuts) if len(part)}


def _shards(batches: Iterator[pa.RecordBatch], limit: int = SHARD_BYTES) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * limit / max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, step):
            held.append(batch.slice(at, step))
            size += held[-1].nbytes
            if size >= limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _count_blocks(benchmark: DataFrame, limit: int) -> int:
    return 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // limit


def _blocks(benchmark: DataFrame, n: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items as (id, text), in ``n`` blocks; null texts have no words."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()]


def _search(texts: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """What ``items`` have in common with every row of ``texts (id, text)``; ``starts`` are the first bytes of the hit words."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(items)
        for shard in _shards(batches):
            n_words, hits, spans = _find(shard["text"].combine_chunks(), phrases)
            rows = range(len(n_words))
            yield pa.RecordBatch.from_arrays([
                shard["id"].combine_chunks(), pa.array(n_words),
                pa.array([hits[i][0] if i in hits else [] for i in rows], pa.list_(pa.int64())),
                pa.array([spans.get(i, []) for i in rows], pa.list_(pa.int64())),
                pa.array([sorted(hits[i][1]) if i in hits else [] for i in rows], pa.list_(pa.string()))],
                ["id", "n_words", "hit_words", "starts", "items"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(search, f"id {kind}, n_words long, hit_words array<long>, starts array<long>, items array<string>")


def _text_id() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def _search_blocks(docs: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """What all blocks together find in each distinct text, which ``id`` names by its hash.

    Every block is searched in the text as it is, so the blocks' hits add up to
    those of an undivided search. What a block finds is written to the shared
    folder before the next block is read, so the driver never holds them all.
    """
    texts = docs.select(_text_id().alias("id"), "text")
    found = reduce(DataFrame.union, [materialize(docs.sparkSession, _search(texts, items), "benchmark-block") for items in _blocks(benchmark, n)])
    # Copies of a text have equal hits, so a set holds one array for each block at most.
    merged = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hit_words", "starts", "items")}
    return found.groupBy("id").agg(F.max("n_words").alias("n_words"), *merged.values())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit_words`` (indexes of words inside benchmark passages) and ``items`` of every document.

    A passage is a run of ten consecutive words of a benchmark item, or all
    words of a shorter one, in any case of A-Z and with any separators. A text
    that is null, empty or without words has no hits, and neither does any text
    if the benchmark is empty. A large benchmark is searched in blocks, each
    over all documents. Other columns are ignored.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    n = _count_blocks(benchmark, block_bytes)
    if n == 1:
        found = _search(docs.withColumnRenamed("doc_id", "id"), next(_blocks(benchmark, n))).withColumnRenamed("id", "doc_id")
    else:
        found = docs.select("doc_id", _text_id().alias("id")).join(_search_blocks(docs, benchmark, n), "id")
    return found.select("doc_id", "n_words", "hit_words", "items")


def digest_passages(found: DataFrame) -> DataFrame:
    """Counts and a digest per document of what ``find_benchmark_passages`` gives."""
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def _cut(text: str, starts: np.ndarray) -> str:
    """``text`` without the words that start at these bytes, each with what follows up to the next word."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = ALPHANUMERIC[data] != 0
    begins = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    owner = np.searchsorted(begins, np.arange(len(data)), "right") - 1
    gone = np.isin(begins, starts)
    return data[(owner < 0) | ~gone[owner]].tobytes().decode()


def _cut_rows(shard: pa.Table, spans: dict[int, np.ndarray]) -> pa.Table:
    """``shard`` with the words that start at these bytes cut from the texts of these rows."""
    texts = shard["text"].to_pylist()
    for row, starts in spans.items():
        texts[row] = _cut(texts[row], starts)
    shard = shard.set_column(shard.schema.get_field_index("text"), "text", pa.array(texts, shard.schema.field("text").type))
    if "n_chars" in shard.column_names:
        counts = shard["n_chars"].to_pylist()
        for row in spans:
            counts[row] = len(texts[row])
        shard = shard.set_column(shard.schema.get_field_index("n_chars"), "n_chars", pa.array(counts, shard.schema.field("n_chars").type))
    return shard


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with benchmark passages cut from ``text``; all columns and rows stay.

    Overlapping passages are cut as one span, also if a large benchmark is
    searched in blocks: a text is cut once, when the hits of all blocks are known.
    ``n_chars``, if there, is counted anew for changed texts. Texts without
    passages stay as they are.
    """
    n = _count_blocks(benchmark, block_bytes)
    if n == 1:
        items = next(_blocks(benchmark, n))

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = Phrases(items)
            for shard in _shards(batches):
                yield from _cut_rows(shard, _find(shard["text"].combine_chunks(), phrases)[2]).to_batches()

        return docs.mapInArrow(clean, docs.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = {row: np.array(starts) for row, starts in enumerate(batch.column(batch.num_columns - 1).to_pylist()) if starts}
            shard = pa.Table.from_batches([batch])
            yield from _cut_rows(shard.remove_column(shard.num_columns - 1), spans).to_batches()

    found = _search_blocks(docs, benchmark, n).where(F.size("starts") > 0).select("id", "starts")
    rows = docs.select(_text_id().alias("id"), F.struct("*").alias("doc")).join(found, "id", "left")
    return rows.select("doc.*", "starts").mapInArrow(cut, docs.schema)
