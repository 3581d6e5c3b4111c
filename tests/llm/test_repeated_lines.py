"""Repeated passages against brute force, with repeated and missing ids; texts are made up."""

import time

import numpy as np

from spendlens.llm import line_dedup


def brute_force(rows):
    """Texts in reading order without the lines that a window seen before covers."""
    seen, out = set(), []
    for doc_id, text in rows:
        if text is None:
            out.append((doc_id, None, 0, 0))
            continue
        lines, covered = text.split("\n"), set()
        for at in range(max(1, len(lines) - 2)):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip(" "):
                if window in seen:
                    covered |= set(range(at, min(at + 3, len(lines))))
                seen.add(window)
        out.append((doc_id, "\n".join(x for i, x in enumerate(lines) if i not in covered), len(lines), len(covered)))
    return out


def test_matches_brute_force_with_odd_ids(spark):
    pick = np.random.default_rng(6)
    texts = ["\n".join(pick.choice(list("abc "), pick.integers(1, 9))) for _ in range(60)] + [None, "", "one\ntwo", "one\ntwo", "a\nb\nc\nd", "a\nb\nc\nd"]
    # Rows in reading order: sorted ids, some of them repeated, and those without an id at the end.
    rows = [(i // 3 if i < 50 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string").coalesce(1)
    found = [tuple(r) for r in line_dedup.remove_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted(brute_force(rows), key=str)
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_long_texts_take_seconds(spark):
    text = "\n".join(f"line {i} of a long text that was made up" for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, "first\n" + text)], "doc_id long, text string")
    start = time.monotonic()
    assert sorted(tuple(r)[1:] for r in line_dedup.remove_repeated_passages(docs).collect()) == [("first", 200_001, 200_000), (text, 200_000, 0)]
    assert time.monotonic() - start < 60
