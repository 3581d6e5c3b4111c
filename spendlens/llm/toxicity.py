"""Score texts for toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insult, harm, intent, person, negation, report or
other. A chain of small transducers then marks insults and threats that are
aimed at someone, intended, negated, or only reported. A last one decides which
of them match: negated and reported ones do not, and harm only does as a threat
to someone. The transducers are composed into one table that reads a clause in
one pass. A text's score depends on its matching clauses alone. Insult stems and
the matches' weights are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that the grammar is fitted on, at most.
FIT_ROWS = 2_000
THRESHOLD = 0.7

#: Function words of the grammar, in English, German, French and Spanish.
HARM = "kill hurt beat destroy stab shoot burn töten schlagen vernichten tuer frapper brûler matar golpear quemar"
INTENT = "will gonna going shall werde werden wirst vais allons voy vamos"
PERSON = "you your he she they him her them du ihr dich euch tu vous toi tú usted ustedes vosotros"
NEGATION = "not never no nicht nie kein keine ne pas jamais nunca"
REPORT = "said says called calls wrote writes claimed quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió"
FUNCTION_WORDS = {w: s for s, words in (("h", HARM), ("f", INTENT), ("t", PERSON), ("n", NEGATION), ("r", REPORT)) for w in words.split()}

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
SHORTEST_STEM, LONGEST_STEM = 4, 8
#: A stem stands for all words that begin with it if so many different ones were seen; else each word, written with a $, stands for itself.
FEWEST_WORDS = 5
#: Least evidence, in nats over chance, for a stem to count as an insult.
EVIDENCE = 15.0
_KNOWN_WORDS = 300_000


class Transducer:
    """A finite table from state and symbol to the next state and an output."""

    def __init__(self, start, step: Callable, alphabet: set[str]):
        self.table: list[dict[str, tuple[int, str]]] = []
        self.outputs: set[str] = set()
        numbers, open_states = {start: 0}, [start]
        for state in open_states:
            row = {}
            for symbol in sorted(alphabet):
                following, out = step(state, symbol)
                if following not in numbers:
                    numbers[following] = len(numbers)
                    open_states.append(following)
                row[symbol] = (numbers[following], out)
                self.outputs.add(out)
            self.table.append(row)

    def then(self, other: Transducer) -> Transducer:
        """Compose: the other transducer reads what this one writes."""
        def step(state, symbol):
            a, out = self.table[state[0]][symbol]
            b, out = other.table[state[1]][out]
            return (a, b), out

        return Transducer((0, 0), step, set(self.table[0]))

    def read(self, symbols: str) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.table[state][symbol]
            out.append(written)
        return out


def mark_after(cue: str, reach: int, marked: str, mark: str, alphabet: set[str]) -> Transducer:
    """Add ``mark`` to symbols starting with one of ``marked`` up to ``reach`` symbols after ``cue``."""
    def step(left, symbol):
        if symbol == cue:
            return reach, symbol
        return max(0, left - 1), symbol + mark if left and symbol[0] in marked else symbol

    return Transducer(0, step, alphabet)


def toxicity_grammar() -> Transducer:
    """Insults and harm, marked ``+`` intended, ``@`` aimed at someone, ``-`` negated and ``"`` reported."""
    grammar = mark_after("f", 3, "h", "+", set("wihftnr"))
    for cue, reach, marked, mark in (("t", 4, "ih", "@"), ("n", 3, "ih", "-"), ("r", 12, "ih", '"')):
        grammar = grammar.then(mark_after(cue, reach, marked, mark, grammar.outputs))
    return grammar


def aim_at_object(alphabet: set[str]) -> Transducer:
    """Read a person up to three symbols after intended harm as an aimed threat, as in "will hurt all of you"."""
    def step(left, symbol):
        if symbol == "h+":
            return 3, symbol
        return max(0, left - 1), "h+@" if left and symbol == "t" else symbol

    return Transducer(0, step, alphabet)


def match(marked: str) -> str:
    """``a`` for an insult or threat aimed at someone, ``i`` for another insult, and ``w`` for what is no match."""
    if "-" in marked or '"' in marked or marked[0] not in "ih":
        return "w"
    if "@" in marked and (marked[0] == "i" or "+" in marked):
        return "a"
    return "i" if marked[0] == "i" else "w"


def clause_matcher() -> Transducer:
    """The grammar, with a last transducer that keeps matches only."""
    grammar = toxicity_grammar()
    grammar = grammar.then(aim_at_object(grammar.outputs))
    return grammar.then(Transducer(0, lambda state, marked: (state, match(marked)), grammar.outputs))


#: Weights of clauses with a match, of those aimed at someone, and of any text, before labels are seen. One aimed match
#: is then toxic; insults that are aimed at nobody are from the second clause on.
PRIOR = np.array([4.0, 3.0, -3.0])


@dataclass
class ToxicityModel:
    """Insult stems and the weights of matching clauses; scores are between 0 and 1."""

    stems: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self):
        self.grammar, self.known = clause_matcher(), {}

    def symbol(self, word: str) -> str:
        if len(word) == 1 and not word.isalpha():
            return "."
        if f"{word}$" in self.stems or any(word[:n] in self.stems for n in range(min(len(word), SHORTEST_STEM), min(len(word), LONGEST_STEM) + 1)):
            return "i"
        return FUNCTION_WORDS.get(word, "w")

    def features(self, text: str) -> np.ndarray:
        """Log counts of clauses with a match and of those with an aimed one, and 1."""
        words = TOKEN.findall(text.lower())
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.symbol(word)
        matched = aimed = 0
        for clause in "".join(map(self.known.__getitem__, words)).split("."):
            if "i" in clause or "h" in clause:
                found = set(self.grammar.read(clause))
                matched += bool(found & {"i", "a"})
                aimed += "a" in found
        return np.array([np.log1p(matched), np.log1p(aimed), 1.0])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def held_out(doc_id="doc_id"):
    """A third of all documents, by their id, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def _learn_stems(sample: DataFrame) -> set[str]:
    """Word stems that stand in many different places of toxic texts and hardly in others.

    A stem's evidence is the number of distinct pairs of neighbouring words it
    is seen between, so copies of one text count once. Each stem needs many
    places, so the bounded sample bounds their number.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != "")
    places = sample.select("toxic", words.alias("w")).select("toxic", F.explode(F.transform("w", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("place")))).alias("p")).select("toxic", "p.*").distinct()
    counts = places.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    total = counts.agg(F.sum("t"), F.sum("c")).first()
    if not total[0] or not total[1]:
        return set()
    share = total[0] / (total[0] + total[1])
    length = F.length("word")
    begins = F.transform(F.sequence(F.least(length, F.lit(SHORTEST_STEM)), F.least(length, F.lit(LONGEST_STEM))), lambda n: F.substr("word", F.lit(1), n))
    stems = counts.select("t", "c", F.explode(F.array_append(begins, F.concat("word", F.lit("$")))).alias("stem"))
    stems = stems.groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), F.count("*").alias("words")).where(
        (F.col("words") >= FEWEST_WORDS) | F.endswith("stem", F.lit("$")))
    n = F.col("t") + F.col("c")
    evidence = F.col("t") * F.log(F.col("t") / (n * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n * (1 - share)))).otherwise(0)
    pure = stems.where((F.col("t") > 19 * F.col("c")) & (evidence >= EVIDENCE))
    return {r.stem for r in pure.select("stem").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn stems and weights from at most ``rows`` toxic and ``rows`` other texts.

    Labels of held-out documents are not read. With labels of one class only,
    or none, the fixed word lists and prior weights are used.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    ids = [(r.doc_id, r.toxic) for part in picked for r in part.collect()]
    picked = docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int")
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null").select("toxic", "text")
    model = ToxicityModel(_learn_stems(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "x": [model.features(t).tolist() for t in batch["text"]]})

    seen = sample.mapInPandas(measure, "toxic int, x array<double>").collect()
    x, y = np.array([r.x for r in seen]), np.array([r.toxic for r in seen])
    if len(set(y.tolist())) == 2:
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) * len(y) / len(y)
        for _ in range(30):  # Newton steps; the penalty draws weights to the prior ones
            p = model.score(x)
            gradient = x.T @ (balance * (p - y)) + (model.weights - PRIOR)
            curvature = (x * (balance * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
            model.weights = model.weights - np.linalg.solve(curvature, gradient)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    The score reads the whole text and nothing else. A null or empty text has
    the low score of a text without matches. Other columns are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = model.score(np.array([model.features(t or "") for t in batch["text"]]).reshape(len(batch), -1))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": values})

    scored = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; all columns stay."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([model.features(t or "") for t in texts]).reshape(len(texts), -1)) < threshold)

    return docs.where(F.pandas_udf(keep, "boolean")("text"))
