"""Find personal data in texts: fixed patterns, and a character model trained on them.

A bidirectional LSTM with CRF transitions is trained in numpy on windows whose
spans the patterns have labelled. It adds spans that the patterns miss. Every
kind of personal data holds a digit or an @, so the model reads the windows
around those characters only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUE = re.compile(r"[0-9@]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        if at >= done and (domain := _DOMAIN.match(text, at + 1)):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", at + 1)


def passes_luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _in_byte_range(address: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in address.split(".")))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, as (kind, start, end) in code points, by start and then kind."""
    found = [("email", *s) for s in _emails(text)]
    if _CUE.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if _in_byte_range(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Windows overlap by half; each is trusted for the cell in its middle.
CELL = 32
WINDOW = 2 * CELL
_OWN = "@._%+-() ,:;/=\"'\n"
_PAD, _DIGIT, _LOWER, _UPPER, _OTHER = range(5)
_SYMBOLS = np.full(128, _OTHER, np.int8)
_SYMBOLS[48:58], _SYMBOLS[97:123], _SYMBOLS[65:91] = _DIGIT, _LOWER, _UPPER
for _i, _c in enumerate(_OWN):
    _SYMBOLS[ord(_c)] = 5 + _i
N_SYMBOLS = 5 + len(_OWN)


def _cells(text: str) -> list[int]:
    """Cells that hold a digit or an @, and their neighbours."""
    cells: set[int] = set()
    for m in _CUE.finditer(text):
        cells.update(range(max(0, m.start() // CELL - 1), (m.end() - 1) // CELL + 2))
    return sorted(c for c in cells if c * CELL < len(text))


def _window(text: str, cell: int) -> np.ndarray:
    start = cell * CELL - CELL // 2
    part = text[max(0, start):start + WINDOW]
    points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full(WINDOW, _PAD, np.int8)
    out[max(0, -start):max(0, -start) + len(points)] = np.where(points < 128, _SYMBOLS[np.minimum(points, 127)], _LOWER)
    return out


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharacterTagger:
    """Bidirectional LSTM over characters with a CRF over tags; tag 0 is outside, then one for each kind."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        n, k = hidden, len(KINDS) + 1
        self.p = {
            "input": draw(0, 0.3, (2, N_SYMBOLS, 4 * n)).astype(np.float32), "recur": draw(0, 0.25, (2, n, 4 * n)).astype(np.float32),
            "out": draw(0, 0.3, (2 * n, k)).astype(np.float32), "bias": np.zeros(k, np.float32),
            "step": (2 * np.eye(k) - 1).astype(np.float32)}
        self.p["input"][..., n:2 * n] += 1  # remember at first

    def _states(self, x: np.ndarray) -> list[np.ndarray]:
        """Gates, cells and outputs of both directions at every step."""
        n = self.p["recur"].shape[1]
        both = np.stack([x, x[:, ::-1]]).astype(np.intp)
        h = c = np.zeros((2, len(x), n), np.float32)
        steps = []
        for t in range(x.shape[1]):
            z = self.p["input"][np.arange(2)[:, None], both[:, :, t]] + h @ self.p["recur"]
            gates = 1 / (1 + np.exp(-z[..., :3 * n]))
            new = np.tanh(z[..., 3 * n:])
            i, f, o = gates[..., :n], gates[..., n:2 * n], gates[..., 2 * n:]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            steps.append((both[:, :, t], h, before, i, f, o, new, bent))
            h = o * bent
        steps.append(h)
        return steps

    def _emit(self, steps: list) -> tuple[np.ndarray, np.ndarray]:
        outs = np.stack([s[1] for s in steps[1:-1]] + [steps[-1]], 2)
        joined = np.concatenate([outs[0], outs[1][:, ::-1]], -1)
        return joined, joined @ self.p["out"] + self.p["bias"]

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self._emit(self._states(x))[1]
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            total = best[:, :, None] + self.p["step"]
            back.append(total.argmax(1))
            best = total.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for came in reversed(back):
            tags.append(came[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags and its gradients."""
        steps = self._states(x)
        joined, scores = self._emit(steps)
        rows, length, k = scores.shape
        step, at = self.p["step"], np.arange(rows)
        ahead, behind = [scores[:, 0]], [np.zeros((rows, k), np.float32)]
        for t in range(1, length):
            ahead.append(_sum_exp(ahead[-1][:, :, None] + step, 1) + scores[:, t])
            behind.append(_sum_exp(step + (scores[:, length - t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _sum_exp(ahead[:, -1], 1)
        gold = np.take_along_axis(scores, y[:, :, None], 2).sum((1, 2)) + step[y[:, :-1], y[:, 1:]].sum(1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(d_scores, y[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1], y[:, 1:]), 1)
        g = {name: np.zeros_like(v) for name, v in self.p.items()}
        g["step"], g["bias"] = pairs, d_scores.sum((0, 1))
        g["out"] = np.einsum("btn,btk->nk", joined, d_scores, optimize=True)
        d_joined = d_scores @ self.p["out"].T
        n = joined.shape[-1] // 2
        d_outs = np.stack([d_joined[..., :n], d_joined[:, ::-1, n:]])
        d_h = d_c = np.zeros((2, rows, n), np.float32)
        for t in reversed(range(length)):
            symbols, h, before, i, f, o, new, bent = steps[t]
            d_h = d_h + d_outs[:, :, t]
            d_c = d_c + d_h * o * (1 - bent * bent)
            d_z = np.concatenate([d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * bent * o * (1 - o), d_c * i * (1 - new * new)], -1)
            one_hot = np.eye(N_SYMBOLS, dtype=np.float32)[symbols]
            g["input"] += one_hot.transpose(0, 2, 1) @ d_z
            g["recur"] += h.transpose(0, 2, 1) @ d_z
            d_h, d_c = d_z @ self.p["recur"].transpose(0, 2, 1), d_c * f
        return float((total - gold).mean()), {name: v / rows for name, v in g.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 200, batch: int = 96, rate: float = 0.02) -> CharacterTagger:
        """Train with Adam on random batches, the same for the same input."""
        pick = np.random.default_rng(11)
        mean, square = ({name: np.zeros_like(v) for name, v in self.p.items()} for _ in range(2))
        for k in range(1, steps + 1):
            rows = pick.integers(0, len(x), batch)
            _, g = self.gradients(x[rows], y[rows])
            for name, v in g.items():
                v = np.clip(v, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * v
                square[name] = 0.99 * square[name] + 0.01 * v * v
                move = mean[name] / (1 - 0.9 ** k) / (np.sqrt(square[name] / (1 - 0.99 ** k)) + 1e-6)
                self.p[name] = (self.p[name] - rate * (1 - 0.9 * k / steps) * move).astype(np.float32)
        return self


#: Windows that the tagger is trained on, at most.
FIT_WINDOWS = 6_000


def fit_tagger(docs: DataFrame, windows: int = FIT_WINDOWS) -> CharacterTagger | None:
    """Train on distinct windows of ``docs`` with the spans that the patterns find.

    Of all windows with a digit or an @, those with the least hash are taken, up
    to ``windows``. None if there are none.
    """
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                cells = _cells(text)
                if not cells:
                    continue
                tags: dict[int, np.ndarray] = {c: np.zeros(WINDOW, np.int8) for c in cells}
                for kind, start, end in pattern_spans(text):
                    for c in range(start // CELL - 1, end // CELL + 2):
                        if c in tags:
                            origin = c * CELL - CELL // 2
                            tags[c][max(0, start - origin):max(0, end - origin)] = KINDS.index(kind) + 1
                rows += [(_window(text, c).tobytes(), tags[c].tobytes()) for c in cells]
            yield pd.DataFrame(rows, columns=["x", "y"])

    seen = docs.select("text").where("text is not null").mapInPandas(label, "x binary, y binary").distinct()
    picked = seen.orderBy(F.xxhash64("x"), "x", "y").limit(windows).collect()
    if not picked:
        return None
    x, y = (np.stack([np.frombuffer(bytes(r[k]), np.int8) for r in picked]).astype(np.intp) for k in (0, 1))
    return CharacterTagger().fit(x, y)


def tagged_spans(texts: list[str], tagger: CharacterTagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Every character takes its tag from the window in whose middle it stands, and
    neighbouring characters of one kind make one span, across windows too.
    """
    places = [(row, cell) for row, text in enumerate(texts) for cell in _cells(text)]
    found: list[list[Span]] = [[] for _ in texts]
    last = None
    for at in range(0, len(places), 1024):
        part = places[at:at + 1024]
        tags = tagger.tag(np.stack([_window(texts[row], cell) for row, cell in part]))[:, CELL // 2:CELL // 2 + CELL]
        for (row, cell), line in zip(part, tags):
            edges = np.flatnonzero(np.diff(line, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if line[start]:
                    span = (KINDS[line[start] - 1], cell * CELL + start, min(cell * CELL + end, len(texts[row])))
                    if start == 0 and last == (row, span[0], span[1]):
                        span = (span[0], found[row].pop()[1], span[2])
                    found[row].append(span)
                    last = (row, span[0], span[2])
    return found


def _plausible(text: str, span: Span) -> bool:
    """Whether a span that only the tagger found has what its kind needs."""
    kind, start, end = span
    part, n = text[start:end], len(_digits(text[start:end]))
    if kind == "email":
        return "@" in part.strip("@") and "." in part.partition("@")[2].strip(".")
    if kind == "ip":
        return bool(_IP.fullmatch(part)) and _in_byte_range(part)
    return 9 <= n <= 15 if kind == "phone" else 12 <= n <= 19 and passes_luhn(_digits(part))


def find_personal_data(docs: DataFrame, tagger: CharacterTagger | None) -> DataFrame:
    """Count and list the personal data of every document.

    Returns ``doc_id``, the number of spans of each kind, ``base_sha256`` (a
    digest of the patterns' spans) and ``spans``: all spans as
    ``kind:start:end``, in code points with the end exclusive. The tagger only adds
    spans that touch none of the patterns'. A null text is read as empty. Other
    columns are ignored.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            rows = []
            for doc_id, text, more in zip(batch["doc_id"], texts, added):
                base = pattern_spans(text)
                more = [s for s in more if not any(s[1] < b[2] and b[1] < s[2] for b in base) and _plausible(text, s)] if more else []
                spans = sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0])))
                listed = [",".join(f"{k}:{a}:{b}" for k, a, b in part) for part in (base, spans)]
                rows.append((doc_id, *(sum(s[0] == kind for s in spans) for kind in KINDS), hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
