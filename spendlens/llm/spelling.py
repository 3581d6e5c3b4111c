"""Group spelling variants of a corpus vocabulary.

Two words are near when one inserted, deleted or replaced character turns one
into the other. Every word's possible edits are generated and looked up in
Bloom filters of the vocabulary, one filter for each word length; only edits
that a filter knows are shuffled, to a join with the vocabulary that removes
the filters' false positives. So all near pairs are found, and only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text_hashes import mix
from spendlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters of Latin script up to U+00FF, after A-Z are lower-cased.
LETTERS = "[a-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent a word must be to count as the right form of a near one.
RATIO = 5
#: Most bytes of Bloom filters sent to the executors at once; a larger vocabulary is looked up part by part.
FILTER_BYTES = 32 << 20
#: A filter is made of blocks of eight 64-bit lanes, for 32 words each; a word sets one bit in each lane of its block.
LANES, BLOCK_WORDS = 8, 32
#: Edits hashed at once.
EDITS_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SALTS = mix(np.arange(1, LANES + 1, dtype=np.uint64)) | np.uint64(1)


def extract_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``: one row for each run of letters of every whole text, A-Z lower-cased."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of the words of one length, and their code points as a matrix."""
    words = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // int(length))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield part, np.array(words[part].tolist(), f"U{length}").view(np.uint32).reshape(len(part), length)


def _terms(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each character adds to its word's hash, and the factor of each place."""
    factors = np.full(points.shape[1], _BASE, np.uint64)
    factors[:1] = 1
    factors = np.multiply.accumulate(factors)
    return mix(points.astype(np.uint64)) * factors, factors


def _places(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    return hashes * _SALTS[lane] >> np.uint64(58)


def _known(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Places in ``hashes`` of the values that a filter may hold."""
    found = np.arange(len(hashes))
    for lane in range(LANES):
        h = hashes[found]
        found = found[(table[_places(h, len(table)), lane] >> _bits(h, lane) & np.uint64(1)).astype(bool)]
    return found


def _edits(points: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word, place and new character (0: none) of the edits that the filters know.

    A pair of words shows up once: a deletion stands for the insertion that
    reverses it, a replacement puts in a later character only, and in a run of
    equal characters only the first is deleted.
    """
    terms, factors = _terms(points)
    total = terms.sum(1, dtype=np.uint64)
    length = points.shape[1]
    if length - 1 in filters:
        upto = np.cumsum(terms, 1, dtype=np.uint64)
        shorter = upto - terms + (total[:, None] - upto) * _INVERSE
        first = np.ones(points.shape, bool)
        first[:, 1:] = points[:, 1:] != points[:, :-1]
        word, place = np.nonzero(first)
        at = _known(mix(shorter[word, place]), filters[length - 1])
        yield word[at], place[at], np.zeros(len(at), np.uint32)
    if length in filters:
        codes = mix(letters.astype(np.uint64))
        word, place = (x.ravel() for x in np.indices(points.shape))
        step = max(1, EDITS_AT_ONCE // max(1, len(letters)))
        for start in range(0, len(word), step):
            w, p = word[start:start + step], place[start:start + step]
            row, letter = np.nonzero(letters[None, :] > points[w, p][:, None])
            rest = total[w] - terms[w, p]
            at = _known(mix(rest[row] + codes[letter] * factors[p[row]]), filters[length])
            yield w[row[at]], p[row[at]], letters[letter[at]]


def _build_filters(vocabulary: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length, put together by Spark; as large as ``blocks`` says."""
    lanes = [f"lane{i}" for i in range(LANES)]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch["word"]):
                length = points.shape[1]
                hashes = mix(_terms(points)[0].sum(1, dtype=np.uint64))
                bits = [(np.uint64(1) << _bits(hashes, i)).view(np.int64) for i in range(LANES)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), length)), pa.array(_places(hashes, blocks[length])), *map(pa.array, bits)],
                    ["length", "block", *lanes])

    marked = vocabulary.select("word").mapInArrow(mark, ", ".join(f"{c} long" for c in ["length", "block", *lanes]))
    rows = marked.groupBy("length", "block").agg(*[F.bit_or(c).alias(c) for c in lanes]).toPandas()
    filters = {}
    for length, part in rows.groupby("length"):
        table = np.zeros((blocks[int(length)], LANES), np.uint64)
        table[part["block"].to_numpy()] = part[lanes].to_numpy().view(np.uint64)
        filters[int(length)] = table
    return filters


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of near words of ``vocabulary (word, n)``, each once: ``word``, ``n``, ``near``, ``near_n``.

    Words must be distinct. The filters take two bytes a word; what exceeds
    ``filter_bytes`` is looked up in further rounds, so memory stays bounded.
    """
    spark = vocabulary.sparkSession
    part_words = max(1, filter_bytes * BLOCK_WORDS // (LANES * 8))
    parts = max(1, -(-vocabulary.count() // part_words))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    letters = np.array(sorted(ord(r.letter) for r in letters), np.uint32)
    known = vocabulary.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts)))
    sizes: dict[int, dict[int, int]] = {}
    for r in known.groupBy("part", F.char_length("word").alias("length")).count().collect():
        sizes.setdefault(r.part, {})[r.length] = r["count"]

    found = None
    for part, counts in sorted(sizes.items()):
        filters = spark.sparkContext.broadcast(_build_filters(
            known.where(F.col("part") == part), {length: -(-n // BLOCK_WORDS) for length, n in counts.items()}))

        def look_up(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, points in _by_length(batch["word"]):
                    words = batch["word"].take(pa.array(rows)).to_pylist()
                    counts = batch["n"].to_numpy(zero_copy_only=False)[rows]
                    for word, place, letter in _edits(points, letters, filters.value):
                        edits = [words[w][:p] + (chr(c) if c else "") + words[w][p + 1:] for w, p, c in zip(word, place, letter)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([words[w] for w in word], pa.string()), pa.array(counts[word], pa.int64()), pa.array(edits, pa.string())],
                            ["word", "n", "near"])

        hits = vocabulary.mapInArrow(look_up, "word string, n long, near string")
        pairs = hits.join(known.where(F.col("part") == part).select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        found = pairs if found is None else found.union(pairs)
    if found is None:
        found = vocabulary.select(F.col("word").alias("near"), "word", "n", F.col("n").alias("near_n")).limit(0)
    return found.select("word", "n", "near", "near_n")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and the ``root`` that following ``form`` from word to word leads to, over at most ``steps`` steps.

    Each round doubles the distance covered.
    """
    spark = forms.sparkSession
    roots = materialize(spark, forms.select("word", F.col("form").alias("root")), "word-roots")
    while steps > 1:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps = -(-steps // 2)
    return roots


def group_variants(counts: DataFrame, ratio: int = RATIO, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``counts (word, n)``.

    ``form`` is the near word with the largest ``n`` (ties: the least in
    code-point order) if that is at least ``ratio`` times the word's own, else
    null. ``root`` is where following forms ends, the word itself if it has
    none. ``n_near`` counts near words. ``ratio`` must be over 1, so forms
    never lead in a circle. Rows with a null or empty word are left out; no
    rows give none.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    spark = counts.sparkSession
    vocabulary = materialize(spark, counts.where("word <> ''").select("word", "n"), "vocabulary")
    both = near_words(vocabulary, filter_bytes).select(F.explode(F.array(
        F.struct("word", F.col("near_n").alias("near_n"), F.col("near").alias("near")),
        F.struct(F.col("near").alias("word"), F.col("n").alias("near_n"), F.col("word").alias("near")))).alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    right = -F.col("best.m") >= ratio * F.col("n")
    words = materialize(spark, vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(right, F.col("best.near")).alias("form"), F.when(right, -F.col("best.m")).alias("form_n")), "near-words")
    # Each step multiplies n by the ratio at least, which bounds the number of steps.
    most, steps = words.agg(F.max("n")).first()[0] or 1, 1
    while ratio ** steps < most:
        steps += 1
    roots = _roots(words.where("form is not null"), steps)
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
