"""Link near-equal vectors through a pivot-permutation index.

Every vector is described by its nearest reference vectors (pivots) in order.
Vectors are listed under each of these pivots; two vectors under one pivot that
share enough pivots are candidates, and their cosine is then computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.session import materialize

COSINE = 0.93
#: Reference vectors, sampled from the input; nearest ones listed; shared ones that make a candidate.
PIVOTS, NEAREST, SHARED = 256, 8, 3
BLOCK = 1024


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose vector has a direction, scaled to length 1 in double precision."""
    for batch in batches:
        rows = []
        for vec_id, label, values in zip(batch["vec_id"], batch["label"], batch["embedding"]):
            v = np.array(values, np.float64)
            top = np.abs(v).max(initial=0)
            if 0 < top < np.inf:
                v = v / top
                rows.append((vec_id, label, v / np.sqrt(v @ v)))
        yield pd.DataFrame(rows, columns=["vec_id", "label", "v"])


def _pairs_within(pivot: int, block: pd.DataFrame, other: pd.DataFrame | None, cosine: float, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows of one block, or of two; a pair that several pivots list counts under the least of them."""
    same = other is None
    other = block if same else other
    a, b = (np.stack(x["near"].to_numpy()) for x in (block, other))
    known, places = np.unique(np.concatenate([a.ravel(), b.ravel()]), return_inverse=True)
    marks = np.zeros((len(a) + len(b), len(known)), np.float32)
    np.put_along_axis(marks, places.reshape(-1, a.shape[1]), 1, 1)
    x, y = marks[:len(a)], marks[len(a):]
    at = int(np.searchsorted(known, pivot))
    found = (x @ y.T >= shared) & (x[:, :at] @ y[:, :at].T == 0)
    if same:
        found = np.triu(found, 1)
    rows, columns = np.nonzero(found)
    for at in range(0, len(rows), 100_000):
        i, j = rows[at:at + 100_000], columns[at:at + 100_000]
        u, v = np.stack(block["v"].to_numpy())[i], np.stack(other["v"].to_numpy())[j]
        near = np.einsum("ij,ij->i", u, v) >= cosine if u.shape[1] == v.shape[1] else np.zeros(len(i), bool)
        yield i[near], j[near]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, nearest: int = NEAREST, shared: int = SHARED) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors with equal ``label`` link when their cosine is at least ``cosine``.
    ``n_links`` counts linked vectors, ``component_id`` is the least ``vec_id``
    reachable, and ``kept`` marks it. A null label, and a vector that is null,
    empty, zero or has null or non-finite components, links with nothing. Equal
    vectors are compared once and counted in full. Vectors of other lengths than
    the most frequent one are compared with their own length only.

    A list longer than a block is compared block by block in separate tasks, so
    no task holds a whole list.
    """
    spark = vectors.sparkSession
    vectors = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(label as long) label", "embedding")
    whole = vectors.where("label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x))")
    usable = whole.mapInPandas(_usable, "vec_id long, label long, v array<double>")
    usable = materialize(spark, usable, "vectors")
    distinct = usable.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    sample = usable.select("v").orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    references: dict[int, np.ndarray] = {}
    for size in {len(r.v) for r in sample}:
        references[size] = np.array([r.v for r in sample if len(r.v) == size])

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for v in batch["v"]:
                points = references.get(len(v))
                order = np.argsort(-(points @ v), kind="stable")[:nearest] if points is not None else np.zeros(0, np.int64)
                # Vectors of a length without pivots, or with few of them, share numbers that stand for the length.
                near.append(np.r_[order, -len(v) * nearest - np.arange(nearest - len(order))])
            yield batch.assign(near=near)

    described = distinct.mapInPandas(describe, "label long, v array<double>, vec_id long, copies long, near array<long>")
    described = materialize(spark, described, "described-vectors")
    listed = described.select("*", F.explode("near").alias("pivot"))
    blocks = described.select("label", F.explode("near").alias("pivot")).groupBy("label", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    listed = listed.join(blocks, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    met = listed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")).withColumns(
        {"low": F.least("block", "with"), "high": F.greatest("block", "with")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = int(key[1]), key[2], key[3]
        rows = rows.sort_values("vec_id", ignore_index=True)
        one = rows[rows["block"] == low].reset_index(drop=True)
        two = None if low == high else rows[rows["block"] == high].reset_index(drop=True)
        if not len(one) or (two is not None and not len(two)):
            return pd.DataFrame({"vec_id": [], "links": [], "linked": []})
        other = one if two is None else two
        links = [np.zeros(len(one), np.int64), np.zeros(len(other), np.int64)]
        least = [one["vec_id"].to_numpy().copy(), other["vec_id"].to_numpy().copy()]
        edges = []
        for i, j in _pairs_within(pivot, one, two, cosine, shared):
            np.add.at(links[0], i, other["copies"].to_numpy()[j])
            np.add.at(links[1], j, one["copies"].to_numpy()[i])
            edges.append((i, j))
        # A spanning forest says as much about components as all links do.
        i, j = (np.concatenate([e[k] for e in edges]) if edges else np.zeros(0, np.int64) for k in (0, 1))
        while len(i):
            before = [x.copy() for x in least]
            low_end = np.minimum(least[0][i], least[1][j])
            np.minimum.at(least[0], i, low_end)
            np.minimum.at(least[1], j, low_end)
            if two is None:
                least[0] = least[1] = np.minimum(*least)
            if all((x == y).all() for x, y in zip(before, least)):
                break
        out = [pd.DataFrame({"vec_id": x["vec_id"], "links": n, "linked": to}) for x, n, to in zip((one, other), links, least)]
        out = pd.concat(out)
        return out[out["links"] > 0]

    found = materialize(spark, met.groupBy("label", "pivot", "low", "high").applyInPandas(compare, "vec_id long, links long, linked long"), "vector-links")
    grouped = connected_components(spark, found.selectExpr("vec_id a", "linked b"))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    named = described.join(counted, "vec_id", "left").join(grouped, F.col("vec_id") == F.col("node"), "left").selectExpr(
        "label", "v", "coalesce(links, 0) + copies - 1 as n_links", "coalesce(component, vec_id) as component_id")
    linked = usable.join(named, ["label", "v"]).select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").selectExpr(
        "vec_id", "coalesce(n_links, 0) as n_links", "coalesce(component_id, vec_id) as component_id",
        "vec_id = coalesce(component_id, vec_id) as kept")
