"""Spelling variants, licence notices and centroid clusters against brute force on small made-up rows."""

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest

from spendlens.llm import centroid_clusters, licences, spelling


def is_near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_variants(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return out


def test_spelling_variants_match_brute_force(spark):
    # Made-up words of few letters, so that many are near; some with equal neighbours, one very long, one beyond U+FFFF.
    letters = np.random.default_rng(5)
    words = {"".join(letters.choice(list("abé"), letters.integers(1, 7))) for _ in range(300)}
    words |= {"aaaa", "aaa", "aa", "ab" * 3000, "ab" * 2999 + "a", "a😀b", "ab", "a漢b", "a"}
    counts = {w: int(letters.integers(1, 4)) ** 5 for w in sorted(words)}
    table = spark.createDataFrame([*counts.items(), (None, 9), ("", 9)], "word string, n long").repartition(3)
    for filter_bytes in (1 << 20, 256):  # all filters at once, and in many parts
        found = spelling.group_variants(table, 2, filter_bytes).collect()
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected_variants(counts, 2)
        assert len(found) == len(counts)


def test_long_chain_of_forms(spark):
    chain = {"b" * i + "a" * (12 - i): 5 ** i for i in range(13)}
    found = {r.word: r.root for r in spelling.group_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert found == dict.fromkeys(chain, "b" * 12)


def test_words_are_counted_over_whole_texts(spark):
    # An extra column named like one of the results.
    rows = [(1, "Straße STRASSE strasse, x1strasse\nÉcole", 0), (1, "strasse " * 9, 0), (None, None, 0), (2, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word int")
    counts = {r.word: r.n for r in spelling.count_words(spelling.extract_words(docs), 5, 1).collect()}
    assert counts == {"straße": 1, "strasse": 12, "École": 1}
    assert spelling.group_variants(spelling.count_words(spelling.extract_words(docs.limit(0)))).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(docs.selectExpr("text word", "doc_id n"), ratio=1)


def test_licence_phrases_match_brute_force(spark):
    filler = ["under", "the", "mit", "license", "apache", "version", "2", "cc", "by", "nc", "é"]
    pick = np.random.default_rng(8)
    texts = [None, "", " -- ", "Under the MIT-License", "under the mit", "license", "CC BY-NC 4.0 cc by nc", *(
        " ".join(pick.choice(filler, 400)) for _ in range(20)), "x " * 700_000 + "Apache License, Version 2.0"]
    docs = spark.createDataFrame([(i % 25 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, label long").repartition(3)
    found = licences.summarize_licences(licences.find_licences(docs)).collect()
    expected = []
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        places = [(at, p.label) for p in licences.PHRASES for k in [p.key.split()] for at in range(len(words) - len(k) + 1) if words[at:at + len(k)] == k]
        starts = [at for at, _ in places]
        expected.append((i % 25 or None, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    assert all(r.score == 1 if r.n_base else r.score <= 1 for r in found)
    assert licences.summarize_licences(licences.find_licences(docs.limit(0))).count() == 0


def test_notices_may_differ_outside_their_key_phrase(spark):
    notice = next(n for n in licences.NOTICES if n.label == "bsd").text
    texts = [notice, notice.replace("modification", "changes"), notice.replace("binary", "compiled"), notice[:50], "Licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.summarize_licences(licences.find_licences(docs)).collect()}
    assert [found[i].labels for i in range(5)] == ["bsd", "bsd", "", "", "gpl,gpl-3"]
    assert found[0].score == 1 and 0.6 <= found[1].score < 1 and found[2].score == 0
    assert found[0].base_labels == "" and found[0].first_word is None
    with pytest.raises(ValueError):
        licences.find_licences(docs, (licences.Notice("x", "not in it", "some words"),))


def test_tree_finds_the_nearest_centroid_and_the_smallest_of_equal_ones():
    pick = np.random.default_rng(3)
    for spread in (2, 300, 1 << 27):
        centroids = pick.integers(-spread, spread, (90, 4))
        centroids[50:60] = centroids[:10]
        points = np.r_[centroids, pick.integers(-spread, spread, (500, 4))]
        owner, distance = centroid_clusters.VantageTree(centroids).nearest(points)
        squares = ((points[:, None] - centroids[None]) ** 2).sum(2)
        assert (owner == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def test_clusters_match_brute_force(spark):
    pick = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(pick.normal(size=3), 1)], i) for i in range(60)]
    odd = [(70, None, 0), (71, [1.0, None, 2.0], 0), (72, [float("nan"), 0.0, 0.0], 0), (73, [float("inf"), 0.0, 0.0], 0), (74, [1.0], 0),
           (75, [], 0), (76, [1e300, 0.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<double>, cluster long").repartition(3)
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows + rows[:5]]
    points = np.array([v for _, v in kept])
    order = sorted(kept, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1].tolist()))
    centroids = np.array([v for _, v in order[:12]])
    for step in itertools.count():
        squares = ((points[:, None] - centroids[None]) ** 2).sum(2)
        owner, distance = squares.argmin(1), squares.min(1)
        if step == 3:
            break
        centroids = np.array([points[owner == k].sum(0) // (owner == k).sum() if (owner == k).any() else c for k, c in enumerate(centroids)])
    inertia = collections.Counter()
    for k, d in zip(owner, distance):
        inertia[k] += d
    expected = sorted((i, k, d, inertia[k], distance.sum(), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                      for (i, _), k, d in zip(kept, owner, distance))
    assert sorted(map(tuple, centroid_clusters.cluster_vectors(vectors, 12, 3, 3).collect())) == expected
    assert centroid_clusters.cluster_vectors(vectors.limit(0)).count() == 0
    assert centroid_clusters.cluster_vectors(vectors.limit(3), 12, 3, 3).count() <= 3
