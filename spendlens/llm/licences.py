"""Find licence notices in texts through a positional index of the notices' rarest words.

Every notice has a key phrase that must stand word for word. A file's licence
words are looked up from the rarest in the corpus to the most common; the two
rarest of a key phrase must stand at the right distance from each other, then
the whole phrase is compared. The notice's other words may differ and decide
how sure the match is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text_hashes import ALPHANUMERIC, hash_words, text_slices


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice; ``key`` is the part of ``text`` that must stand as it is."""
    label: str
    key: str
    text: str


def phrase(label: str, key: str) -> Notice:
    return Notice(label, key, key)


#: Short phrases that name a licence.
PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)
#: Further names of licences, and the opening words of their notices.
NOTICES = (
    phrase("gpl", "gnu general public license"),
    phrase("gpl-2", "gnu general public license version 2"),
    phrase("gpl-3", "gnu general public license version 3"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl-2", "mozilla public license version 2"),
    phrase("epl", "eclipse public license"),
    phrase("cc-by-sa", "cc by sa"),
    phrase("cc-by-nd", "cc by nd"),
    phrase("cc0", "cc0 1 0 universal"),
    phrase("mit", "spdx license identifier mit"),
    phrase("apache-2", "spdx license identifier apache 2"),
    Notice("mit", "permission is hereby granted free of charge",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("unlicense", "free and unencumbered software",
           "this is free and unencumbered software released into the public domain"),
)
#: Least share of a notice's words, weighted by rarity, that must stand in place.
SHARE = 0.6


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), ALPHANUMERIC)[0]


class _Index:
    """Word numbers of all notices, and for each notice where its rarest words stand."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        hashed = [_hashes(n.text) for n in notices]
        self.known = np.unique(np.concatenate(hashed)) if hashed else np.zeros(0, np.uint64)
        self.texts = [np.searchsorted(self.known, h) for h in hashed]
        self.keys = []
        for notice, text in zip(notices, self.texts):
            key = np.searchsorted(self.known, _hashes(notice.key))
            starts = [i for i in range(len(text) - len(key) + 1) if (text[i:i + len(key)] == key).all()]
            if not len(key) or not starts:
                raise ValueError(f"the key phrase of {notice.label} does not stand in its notice: {notice.key!r}")
            self.keys.append((starts[0], key))
        self.rarity = np.ones(len(self.known))

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each hashed word; -1 for words of no notice."""
        if not len(self.known):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at, -1)

    @cached_property
    def postings(self) -> list[tuple[int, int, int]]:
        """Notice and the places in its key phrase of its rarest and second rarest word."""
        out = []
        for i, (_, key) in enumerate(self.keys):
            order = np.argsort(-self.rarity[key], kind="stable")
            out.append((i, int(order[0]), int(order[min(1, len(order) - 1)])))
        return sorted(out, key=lambda p: -self.rarity[self.keys[p[0]][1][p[1]]])

    def find(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each notice with the words where it starts and the share of it found there.

        ``numbers`` are the word numbers of several texts in a row, ``ends``
        the end of the text that each word belongs to.
        """
        hits = np.flatnonzero(numbers >= 0)
        hits = hits[np.argsort(numbers[hits], kind="stable")]
        edges = np.searchsorted(numbers[hits], np.arange(len(self.known) + 1))
        for notice, rare, second in self.postings:
            before, key = self.keys[notice]
            starts = hits[edges[key[rare]]:edges[key[rare] + 1]] - rare
            starts = starts[(starts >= 0) & (starts + len(key) <= len(numbers))]
            starts = starts[numbers[starts + second] == key[second]]
            starts = starts[(ends[starts] >= starts + len(key))]
            for i, word in enumerate(key):
                starts = starts[numbers[starts + i] == word]
            if not len(starts):
                continue
            text = self.texts[notice]
            places = starts[:, None] + np.arange(len(text)) - before
            inside = (places >= 0) & (places < len(numbers))
            places = np.where(inside, places, 0)
            same = inside & (numbers[places] == text) & (ends[places] == ends[starts][:, None])
            weight = self.rarity[text]
            yield notice, starts, np.round(same @ weight / weight.sum(), 9)


def _word_rarity(docs: DataFrame, index: _Index) -> np.ndarray:
    """Inverse document frequency of the notices' words over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(index.known), np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, data, offsets in text_slices(batch["text"]):
                words, _, first = hash_words(data, offsets, ALPHANUMERIC)
                numbers = index.number(words)
                hit = np.flatnonzero(numbers >= 0)
                row = np.searchsorted(first, hit, "right") - 1
                pairs = np.unique(row * len(seen) + numbers[hit])
                seen += np.bincount(pairs % len(seen), minlength=len(seen)) if len(seen) else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(seen))), pa.array(np.r_[rows, seen])], ["word", "docs"])

    counted = docs.select("text").mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    found = {r.word: r.docs for r in counted.collect()}
    total = found.get(-1, 0)
    return np.array([1 + np.log((1 + total) / (1 + found.get(i, 0))) for i in range(len(index.known))])


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, share: float = SHARE) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of every document.

    ``places`` lists each place of each notice: its ``label``, its ``key``
    phrase, the ``word`` where that starts (counted from 0) and the ``share``
    of the notice found around it, from 0 to 1. Words are runs of digits,
    letters and characters from U+0080 on, without regard to the case of A-Z.
    Every place of a key phrase is found, overlapping ones too, if the share
    is at least ``share``. Null and empty texts have no words and no places.
    Ids are passed on as they are, null and repeated ones too.
    """
    index = _Index(tuple(notices))
    index.rarity = _word_rarity(docs, index)
    place = pa.struct([("label", pa.string()), ("key", pa.string()), ("word", pa.int64()), ("share", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                words, _, first = hash_words(data, offsets, ALPHANUMERIC)
                numbers, sizes = index.number(words), np.diff(first)
                ends = np.repeat(first[1:], sizes)
                found: list[list[dict]] = [[] for _ in sizes]
                for notice, starts, shares in index.find(numbers, ends):
                    rows = np.searchsorted(first, starts, "right") - 1
                    for row, start, s in zip(rows, starts, shares):
                        if s >= share:
                            found[row].append({"label": notices[notice].label, "key": notices[notice].key,
                                               "word": int(start - first[row]), "share": float(s)})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sizes)), pa.array(sizes), pa.array(found, pa.list_(place))], ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, places array<struct<label: string, key: string, word: long, share: double>>")


def summarize_licences(found: DataFrame, phrases: tuple[Notice, ...] = PHRASES) -> DataFrame:
    """One line per document: its labels, and how often and where the given short phrases stand in it."""
    def labels(places: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    keys = F.array(*[F.lit(p.key) for p in phrases])
    named = found.withColumn("named", F.filter("places", lambda p: F.array_contains(keys, p["key"])))
    return named.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.word").alias("first_word"),
                        F.array_max("named.word").alias("last_word"), labels("named").alias("base_labels"), labels("places").alias("labels"),
                        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
