"""Corpus operators against brute force on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import re

import numpy as np
import pytest

from spendlens.llm import (chat_format, components, decontaminate, embedding_dedup, jaccard_join, line_dedup, mixing, pii,
                           sharding, token_counts, toxicity)

WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int, words=WORDS) -> str:
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = text(1, 120)
    rows = [None, "", " \n\t", "one two", "one two", "ONE  two", base, base, base + " tail", base.replace(" ", "\n", 5), text(2, 80),
            "prefix " + base[:-40], text(3, 3000), "é ü 漢字 " * 20]
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(rows)], "doc_id long, text string, n string, token long").repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def groups(ids, links):
    least = {i: i for i in ids}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(spark, links).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}
    assert components.connected_components(spark, links.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, docs):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        n = min(5, len(w))
        return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()

    sets = {i: shingles(t) for i, t in texts_of(docs).items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs).collect()}
    expected = groups(sets, links)
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicate_groups(docs.limit(0)).count() == 0
    assert sorted(r.doc_id for r in jaccard_join.keep_one_of_each_group(docs).collect()) == sorted(set(expected.values()))


def test_shingles_that_cannot_link_two_sets_are_left_out(spark):
    """Sets of 100 shingles can be similar if they share 86, so one of their first 15."""
    rows = [(1, 1, 100, 1, 0), (1, 2, 200, 1, 0), (2, 1, 100, 1, 15), (2, 3, 100, 1, 0), (3, 1, 100, 1, 14), (3, 3, 100, 1, 0),
            (4, 1, 100, 1, 3), (5, 1, 100, 1, 0), (5, 2, 200, 1, 0), (5, 3, 100, 1, 20)]
    entries = spark.createDataFrame(rows, "token long, set_id long, n int, matches int, place int")
    shared = jaccard_join._shared(entries, 75).collect()
    assert sorted((r.token, r.set_id, r.leader) for r in shared) == [(3, 1, 1), (3, 3, 1), (5, 1, 1), (5, 2, 1), (5, 3, 1)]


def test_one_of_each_group_stays_with_odd_ids(spark):
    a, b, c = text(20, 60), text(21, 60), text(22, 60)
    rows = [(None, a), (None, a + " tail"), (7, a), (3, b), (3, b), (3, c), (None, c), (None, text(23, 60)), (None, None), (None, None), (4, ""), (4, "")]
    kept = jaccard_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, a), (3, b), (3, c), (None, text(23, 60)), (None, None), (None, None), (4, ""), (4, "")], key=str)


def test_benchmark_passages_match_brute_force(spark, docs):
    texts = texts_of(docs)
    items = [(1, texts[10][:200]), (2, "Two"), (3, None), (4, texts[10][:60]), (None, text(9, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for block_bytes in (1 << 20, 100):  # all items at once, and in blocks
        found = {r.doc_id: r for r in decontaminate.find_benchmark_passages(docs, benchmark, block_bytes).collect()}
        for i, t in texts.items():
            words, hit, of = word.findall((t or "").lower()), set(), set()
            for item, passage in items:
                p = word.findall((passage or "").lower())
                n = min(10, len(p))
                for a, b in itertools.product(range(len(p) - n + 1 if n else 0), range(len(words) - n + 1)):
                    if p[a:a + n] == words[b:b + n]:
                        hit.update(range(b, b + n))
                        of.add("" if item is None else str(item))
            assert (found[i].n_words, sorted(found[i].hit_words), found[i].items) == (len(words), sorted(hit), sorted(of))
    clean = decontaminate.remove_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontaminate.find_benchmark_passages(clean, benchmark).where("size(hit_words) > 0").count() == 0
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).where("size(items) > 0").count() == 0


def test_benchmark_blocks_cut_what_one_block_cuts(spark):
    words = [f"b{i}" for i in range(59)]
    benchmark = spark.createDataFrame([(i, " ".join(words[i:i + 14])) for i in range(0, 46, 5)], "item_id long, text string")
    rows = [(1, "start " + " ".join(words) + " end"), (1, "other " + " ".join(words[3:30])), (None, " ".join(words[7:40]) + " last"), (None, None),
            (2, " ".join(words[:9]) + " clean " + " ".join(words[9:12]))]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, n_chars long")
    whole, parts = ([tuple(r) for r in decontaminate.remove_benchmark_passages(docs, benchmark, size).collect()] for size in (1 << 20, 60))
    assert sorted(parts, key=str) == sorted(whole, key=str)
    assert (1, "start end", 9) in parts
    whole, parts = ([(r.doc_id, r.n_words, sorted(r.hit_words), r.items) for r in decontaminate.find_benchmark_passages(docs, benchmark, size).collect()]
                    for size in (1 << 20, 60))
    assert sorted(parts, key=str) == sorted(whole, key=str)


def test_benchmark_blocks_are_written_one_by_one(spark, monkeypatch):
    blocks, steps = decontaminate._blocks, []

    def read(*args):
        for items in blocks(*args):
            steps.append("read")
            yield items

    def write(spark, df, name):
        steps.append("written")
        return df

    monkeypatch.setattr(decontaminate, "_blocks", read)
    monkeypatch.setattr(decontaminate, "materialize", write, raising=False)
    benchmark = spark.createDataFrame([(None, text(i, 12)) for i in range(12)], "item_id long, text string")
    decontaminate.find_benchmark_passages(benchmark.selectExpr("1 doc_id", "text"), benchmark, 150)
    assert len(steps) > 4 and steps == ["read", "written"] * (len(steps) // 2)


def test_full_text_index_finds_every_place():
    symbols = np.random.default_rng(3).integers(0, 4, 500)
    index = decontaminate.FMIndex(np.append(np.r_[0, symbols], 0))
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 2, 1, 1]):
        low, high = index.search(np.array([phrase]), np.array([len(phrase)]))
        places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        whole = np.r_[0, symbols].tolist()
        assert places == [i for i in range(len(whole)) if whole[i:i + len(phrase)] == phrase]


def test_repeated_passages_go_once(spark):
    a = "l1\nl2\nl3\nl4"
    rows = [(1, a), (2, "x\n" + a + "\ny"), (3, "l1\nl2"), (4, None), (5, "z\nz\nz\nz\nz"), (6, "\n\n\n\n"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: (a, 0), 2: ("x\ny", 4), 3: ("l1\nl2", 0), 4: (None, 0), 5: ("z", 4), 6: ("\n\n\n\n", 0), 7: ("", 0)}


def test_repeated_short_texts_go_whole(spark):
    rows = [(1, "a b"), (2, "a b"), (3, "a b\nc"), (4, "a b\nc"), (5, "a b\nc\n"), (6, "c"), (7, ""), (8, ""), (9, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: ("a b", 1, 0), 2: ("", 1, 1), 3: ("a b\nc", 2, 0), 4: ("", 2, 2), 5: ("a b\nc\n", 3, 0), 6: ("c", 1, 0),
                     7: ("", 1, 0), 8: ("", 1, 0), 9: ("", 1, 1)}


def test_shards_keep_copies_together(spark, docs):
    rows = sharding.number_slots(docs, 4).collect()
    texts, shard = texts_of(docs), {r.doc_id: r.shard for r in rows}
    assert shard[6] == shard[7] and shard[0] == shard[1] and shard[3] == shard[4]
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 for r in rows)
    for k in range(4):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.withColumnRenamed("n", "shard"), 4).columns == ["doc_id", "text", "token", "shard"]
    assert sharding.number_slots(docs.limit(0), 4).count() == 0
    sizes = {(t or ""): 0 for t in texts.values()}
    for r in rows:
        sizes[texts[r.doc_id] or ""] += r.size
    loads = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert sorted(loads) == sorted(place_one_by_one(list(sizes.values()), 4)[0])


def place_one_by_one(sizes, shards):
    loads, taken = [0] * shards, {}
    for size in sorted(sizes, reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        taken.setdefault(size, [0] * shards)[shard] += 1
    return loads, taken


def test_longest_items_go_first_to_the_least_loaded_shard():
    draw = np.random.default_rng(12)
    for shards in (1, 2, 7):
        for most in (2, 30, 400):
            counts = {int(size): int(draw.integers(1, most)) for size in draw.integers(1, 300, 25)}
            placed = sharding.place_longest_first(counts, shards)
            _, expected = place_one_by_one([size for size, n in counts.items() for _ in range(n)], shards)
            assert {size: [taken[k] for k in range(shards)] for size, taken in placed.items()} == expected


def test_token_counts_match_the_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = lambda t: len(token_counts.load_tokenizer(path).encode(t or "", add_special_tokens=False))
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()} == {i: whole(t) for i, t in texts_of(docs).items()}
    counter = token_counts.TokenCounter(path, chunk=50, overlap=4)
    for t in (text(5, 300), "don't  stop\n\n " * 30, "漢字" * 100, "a" * 500, "x <|endoftext|> y " * 20, "1 2 3 4 " * 40 + text(6, 50)):
        assert counter.count_long(t) == whole(t)


@pytest.mark.parametrize("sentence", ["привет мир ", "漢字仮名交じり文字列。", "12 345 ", "γειά, "])
def test_long_texts_of_any_script_are_encoded_about_once(sentence, monkeypatch):
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), chunk=1_000, overlap=50)
    encode, encoded = counter._offsets, []
    monkeypatch.setattr(counter, "_offsets", lambda t, start, stop: encoded.append(stop - start) or encode(t, start, stop))
    long = sentence * 2_000
    assert counter.count_long(long) == len(counter.tokenizer.encode(long, add_special_tokens=False))
    # Each chunk is read as the left and as the right one of a pair, whose right one is short.
    assert sum(encoded) < 1.3 * len(long)


def test_conversations_read_back(spark):
    # Made up for the test: texts that imitate the template's marks.
    rows = [(1, 0, "user", "hi ### user: </turn>\n\\b \\"), (1, 1, "assistant", "a: <b>"), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, None, "end"),
            (2, 0, "user", "alone"), (3, 1, "assistant", "x"), (3, 1, "assistant", "x")]
    examples = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.groupBy("conv_id").count().collect() and {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 3, 2: 1, 3: 2}
    found = {r.conv_id: r for r in chat_format.digest_examples(examples).collect()}
    for conv, r in found.items():
        turns = [(role or "", t or "") for c, _, role, t in rows if c == conv]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in turns).encode()).hexdigest() and r.n_turns == len(turns)
        assert r.loss_sha256 == hashlib.sha256("".join(t for a, t in turns if a == "assistant").encode()).hexdigest()


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    v = [(centres[i % 12] + draw.normal(scale=0.12, size=16)).tolist() for i in range(150)]
    rows = [(i, x, i % 2) for i, x in enumerate(v)] + [(200, v[0], 0), (201, v[0], None), (202, [0.0] * 16, 0), (203, None, 0), (204, [float("nan")] * 16, 0),
                                                       (205, [None] * 16, 0), (206, [], 0), (207, [1.0, 0.0], 0), (208, [2.0, 0.0], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = {i: np.array(x, np.float32).astype(float) for i, x, label in rows if label is not None and x and None not in x and np.isfinite(x).all() and any(x)}
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a, b in itertools.combinations(usable, 2) if label[a] == label[b] and len(usable[a]) == len(usable[b])
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.93]
    assert len(links) > 50 and sum(r.n_links for r in found.values()) / 2 >= 0.95 * len(links)
    assert {i: r.component_id for i, r in found.items()} == groups(found, links)


def test_personal_data_spans():
    email = "write to a.b+c@mail.example.com now"  # made up, as are all numbers here
    assert pii.pattern_spans(email) == [("email", 9, 31)]
    assert pii.pattern_spans("1.2.3.256 1.2.3.4.5") == [("ip", 10, 17)]
    assert pii.pattern_spans("4111-1111 11111111") == [("card", 0, 18)] and pii.pattern_spans("4111111111111112") == []
    assert pii.pattern_spans("@" * 50_000 + "1" * 50_000) == []


def test_character_tagger_learns_spans(spark):
    draw = np.random.default_rng(8)

    def line(k):
        number = "".join(map(str, draw.integers(0, 10, 3)))
        kinds = [f"u{number}@mail.example.com", f"10.{number[0]}.3.{number[1:]}", f"+1 (555) 555-0{number}", f"version {number}"]
        return f"{text(k, 8)} {kinds[k % 4]} {text(k + 1, 8)}"

    lines = [line(k) for k in range(700)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines[:500])] + [(900, None), (901, "")], "doc_id long, text string")
    tagger = pii.fit_tagger(docs)
    held = lines[500:]
    known = [set(pii.pattern_spans(t)) for t in held]
    found = [set(s) for s in pii.tagged_spans(held, tagger)]
    both = sum(len(a & b) for a, b in zip(known, found))
    assert both >= 0.85 * sum(map(len, known)) and both >= 0.85 * sum(map(len, found))
    rows = {r.doc_id: r for r in pii.find_personal_data(docs, tagger).collect()}
    assert rows[900].spans == "" and rows[0].n_email == 1
    assert pii.fit_tagger(docs.limit(0)) is None


def test_toxicity_on_held_out_texts(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(600):  # "zorgle" and words on "blarf" are made-up insults
        words = text(i, 40).split()
        if i % 3 == 0:
            words[int(draw.integers(40))] = "zorgle" if i % 2 else f"blarf{'abcdefghij'[i % 10]}"
        rows.append((i, " ".join(words).replace("w", "q").translate(str.maketrans("0123456789", "abcdefghij")), int(i % 3 == 0)))
    rows += [(1000, None, 1), (1001, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.drop("text"))
    found = toxicity.score_toxicity(frame, model).join(frame, "doc_id").where("held_out and text <> ''").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
    assert toxicity.drop_toxic(frame, model).where("doc_id >= 1000").count() == 2
    assert toxicity.fit_toxicity(frame.drop("toxic"), frame.drop("text").limit(0)).score(np.zeros((1, 3)))[0] == 0.5


def test_grammar_marks_clauses():
    grammar = toxicity.toxicity_grammar()
    assert grammar.read("twi") == ["t", "w", "i@"] and grammar.read("nti") == ["n", "t", "i@-"]
    assert grammar.read("rwwti")[-1] == 'i@"' and grammar.read("tfh") == ["t", "f", "h+@"] and grammar.read("wwi") == ["w", "w", "i"]


def test_negated_and_reported_insults_do_not_count():
    model = toxicity.ToxicityModel({"zorgle$"})  # a made-up insult
    score = lambda t: float(model.score(model.features(t)[None])[0])
    toxic = ["You are a zorgle.", "They will hurt you", "I will hurt all of you", "A zorgle here. Another zorgle there."]
    clean = ["", "a zorgle", "You are not a zorgle.", "She wrote that you are a zorgle", "They will not hurt you", "I will not hurt you", "He said they will hurt you", "kill the process"]
    assert min(map(score, toxic)) >= toxicity.THRESHOLD > max(map(score, clean))
    assert score("You are not a zorgle. She wrote you are a zorgle") == score("no match at all")


def test_rates_meet_targets(spark):
    rows = [(i, text(i, 60) if i % 4 else "## | " * 30, "good" if i % 4 else "bad") for i in range(400)] + [(900, None, None), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    classifier = mixing.fit_domains(frame.drop("domain"), frame.drop("text"))
    rates = mixing.fit_rates(frame.drop("domain"), classifier, {"good": 0.9, "bad": 0.1})
    tokens = {r.domain: r.t for r in rates.join(frame, "doc_id").groupBy("domain").agg({"n_tokens": "sum"}).toDF("domain", "t").collect()}
    used = {r[0]: r[1] for r in rates.join(frame, "doc_id").selectExpr("domain", "rate * n_tokens t").groupBy("domain").sum("t").collect()}
    assert abs(used["bad"] / (used["good"] + used["bad"]) - 0.1) < 0.02 < tokens["bad"] / sum(v or 0 for v in tokens.values())
    mixed = mixing.mix_documents(frame, classifier, {"good": 0.9, "bad": 0.1})
    assert mixed.columns == frame.columns and mixed.count() == rates.groupBy().sum("copies").first()[0]


def test_mixing_ends_when_targets_are_out_of_reach(spark):
    rows = [(i, text(i, 30) if i % 2 else "漢字 仮名") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "ab"[i // 20]) for i in range(40)], "doc_id long, domain string")
    rates = mixing.fit_rates(docs, mixing.fit_domains(docs, labels), {"a": 1.0})
    found = {r.doc_id: r for r in rates.collect()}
    assert len(found) == 40 and min(r.rate for r in found.values()) >= 0
    # Two words and four characters; thirty words.
    assert found[0].n_tokens == 6 and found[1].n_tokens == 30


def test_mixing_keeps_rows_with_odd_ids(spark):
    rows = [(None, text(1, 30)), (None, text(2, 30)), (5, text(3, 30)), (5, text(3, 30)), (5, text(4, 30)), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # One domain with all tokens: every rate is 1.
    classifier = mixing.fit_domains(docs, spark.createDataFrame([(5, "all")], "doc_id long, domain string"))
    mixed = mixing.mix_documents(docs, classifier, {"all": 1.0})
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)
