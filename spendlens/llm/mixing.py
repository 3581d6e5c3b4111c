"""Choose how often to use each document so that domains reach target shares.

A classifier gives every document a probability for each domain instead of one
domain. Nonnegative rates are then fitted by projected gradient steps so that
the expected tokens of each domain meet their targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text_hashes import SPACED, hash_words, text_slices
from spendlens.session import materialize

#: Labelled documents of each domain that the classifier is fitted on, at most.
FIT_ROWS = 4_000
#: Steps end when all gaps together are this share of the tokens, or when a step closes less than this share of the gap.
TOLERANCE = 1e-3
#: How strongly rates are drawn to 1, so that of all solutions the one nearest to the input is taken.
PULL = 1e-3

N_FEATURES = 260
#: First UTF-8 bytes of kana and Chinese characters. Such text has no spaces, so each character counts as a token, as well as each word.
_UNSPACED = slice(0xE3, 0xEA)


def _describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and its features: roots of byte shares, distinct words, word length and text length."""
    n_tokens, features = np.zeros(len(texts), np.int64), np.zeros((len(texts), N_FEATURES), np.float32)
    for first, data, offsets in text_slices(texts):
        words, _, edges = hash_words(data, offsets, SPACED)
        n_tokens[first:first + len(edges) - 1] = np.diff(edges)
        for i in range(len(edges) - 1):
            part, own = data[offsets[i]:offsets[i + 1]], words[edges[i]:edges[i + 1]]
            if len(part):
                x = features[first + i]
                seen = np.bincount(part, minlength=256)
                n_tokens[first + i] += seen[_UNSPACED].sum()
                x[:256] = np.sqrt(seen / len(part))
                x[256:259] = len(np.unique(own)) / max(1, len(own)), len(own) / len(part), np.log1p(len(part)) / 10
    features[:, -1] = 1
    return n_tokens, features


class DomainClassifier:
    """Softmax regression; ``domains`` names the columns of the probabilities."""

    def __init__(self, domains: list[str], x: np.ndarray, y: np.ndarray, rounds: int = 300):
        self.domains = domains
        self.centre = x.mean(0) if len(x) else np.zeros(N_FEATURES)
        self.scale = x.std(0) + 1e-2 if len(x) else np.ones(N_FEATURES)
        self.centre[-1:], self.scale[-1:] = 0, 1
        self.weights = np.zeros((N_FEATURES, len(domains)))
        x, target, move = (x - self.centre) / self.scale, np.eye(len(domains))[y], 0
        for _ in range(rounds if len(domains) > 1 else 0):
            gradient = x.T @ (self._softmax(x) - target) / len(x) + 1e-4 * self.weights
            move = 0.9 * move - 0.05 * gradient
            self.weights = self.weights + move

    def _softmax(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return self._softmax((features - self.centre) / self.scale)


def fit_domains(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DomainClassifier:
    """Fit on ``labels (doc_id, domain)``, at most ``rows`` documents of each domain; null domains are left out."""
    known = labels.where("domain is not null").selectExpr("doc_id", "cast(domain as string) domain")
    domains = sorted(r.domain for r in known.select("domain").distinct().collect())
    ids = [tuple(r) for d in domains for r in known.where(F.col("domain") == d).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]
    picked = docs.sparkSession.createDataFrame(ids, "doc_id long, domain string")
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("domain", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _describe(batch.column(1))[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in x], pa.binary())], ["domain", "x"])

    seen = sample.mapInArrow(measure, "domain string, x binary").collect()
    domains = sorted({r.domain for r in seen}) or ["all"]
    x = np.array([np.frombuffer(bytes(r.x), np.float32) for r in seen], np.float64).reshape(len(seen), N_FEATURES)
    return DomainClassifier(domains, x, np.array([domains.index(r.domain) for r in seen], np.int64))


def _matrix(column: pa.Array, n_domains: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, n_domains)


def _rates(p: np.ndarray, pulls: list[np.ndarray]) -> np.ndarray:
    """Repeat the steps taken so far for documents with domain probabilities ``p``."""
    rate = np.ones(len(p))
    for pull in pulls:
        rate = np.maximum(0, rate - p @ pull - PULL * (rate - 1))
    return rate


def _rounding_key() -> Column:
    """What decides whether a rate is rounded up: the id, or the text where the id is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _round(rate: Column, key: Column) -> Column:
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)).cast("int")


def _fit(docs: DataFrame, classifier: DomainClassifier, shares: dict[str, float]) -> tuple[DataFrame, list[np.ndarray]]:
    """``doc_id``, ``key``, ``n_tokens`` and domain probabilities ``p`` of every document, and the steps that lead to its rate."""
    spark = docs.sparkSession
    n_domains = len(classifier.domains)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, x = _describe(batch.column(1))
            p = classifier.probabilities(x)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n), pa.array(list(p), pa.list_(pa.float64()))],
                                             ["doc_id", "key", "n_tokens", "p"])

    soft = materialize(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _rounding_key().alias("key")).mapInArrow(
        describe, "doc_id long, key long, n_tokens long, p array<double>"), "domain-probabilities")

    def totals(pulls: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain at the present rates, and what a unit pull on each domain changes."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_domains, n_domains + 1))
            for batch in batches:
                n, p = batch.column(0).to_numpy(), _matrix(batch.column(1), n_domains)
                rate = _rates(p, pulls)
                sums[:, 0] += p.T @ (n * rate)
                sums[:, 1:] += p.T @ (p * (n * (rate > 0))[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["at", "value"])

        rows = soft.select("n_tokens", "p").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(n_domains * (n_domains + 1))
        for r in rows:
            sums[r["at"]] = r["value"]
        sums = sums.reshape(n_domains, -1)
        return sums[:, 0], sums[:, 1:]

    pulls: list[np.ndarray] = []
    have, change = totals(pulls)
    target = np.array([max(0.0, shares.get(d, 0.0)) for d in classifier.domains]) * (have > 0)
    target = target / target.sum() * have.sum() if target.sum() > 0 else have
    gap, before = have - target, np.inf
    while TOLERANCE * max(1.0, target.sum()) < np.abs(gap).sum() and (gap @ gap) < (1 - TOLERANCE) * before:
        before = gap @ gap
        # Row sums bound how far a step can overshoot, as all changes have one sign.
        pulls.append(gap / np.maximum(change.sum(1), 1e-9))
        have, change = totals(pulls)
        gap = have - target
    return soft, pulls


def fit_rates(docs: DataFrame, classifier: DomainClassifier, shares: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``rate`` and ``copies`` of every document.

    The rates minimise the squared gap between the expected tokens of each
    domain and ``shares`` of all tokens. Domains that ``shares`` does not name
    have the target 0; shares of domains that no document can belong to are left
    out and the others scaled to 1. A step depends on a document's
    probabilities only, so the driver keeps one short vector for each step and tasks
    repeat the steps; no state is kept for each document. Steps go on until the
    targets are met, or, for shares that no rates can give, until the gap stays.

    ``copies`` is the rate rounded up or down by a hash of the id, or of the text
    where the id is null, so that its mean is the rate. Texts without words, or
    null, have no tokens and the rate that their probabilities give. Other columns
    are ignored.
    """
    soft, pulls = _fit(docs, classifier, shares)
    n_domains = len(classifier.domains)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = pa.array(_rates(_matrix(batch.column(3), n_domains), pulls))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], rates], ["doc_id", "key", "n_tokens", "rate"])

    rated = soft.mapInArrow(rate, "doc_id long, key long, n_tokens long, rate double")
    return rated.select("doc_id", "n_tokens", "rate", _round(F.col("rate"), F.col("key")).alias("copies"))


def mix_documents(docs: DataFrame, classifier: DomainClassifier, shares: dict[str, float]) -> DataFrame:
    """``docs`` with every row repeated as often as ``fit_rates`` says; rows with no copies go, all columns stay.

    A row's rate follows from its own text, so no join by id is needed, and ids
    can be null or repeated.
    """
    _, pulls = _fit(docs, classifier, shares)

    def rate(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series(_rates(classifier.probabilities(_describe(pa.Array.from_pandas(texts, type=pa.string()))[1]), pulls))

    copies = _round(F.pandas_udf(rate, "double")("text"), _rounding_key())
    rows = docs.select(F.struct("*").alias("doc"), copies.alias("copies"))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
