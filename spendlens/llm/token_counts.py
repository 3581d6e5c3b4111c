"""Count the tokens of whole texts as a byte-level BPE tokenizer file gives them.

The tokenizer first splits a text into runs of letters, digits or signs, each with
its leading space. So a token always starts at a single space between two letters
or digits, and where a sign or space follows a letter, in any script. Ordinary
texts are counted piece by piece between such spaces, and repeated pieces once.
Huge texts are encoded in overlapping chunks that are joined where a run ends and
both chunks begin a token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: An overlap must be longer than any special string of the tokenizer, so that no chunk end hides one from both chunks.
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 256
TOKEN_LIMIT = 1024

#: A single space between two letters or digits: a token starts here in any context.
STABLE = re.compile(r" (?=[^\W_])(?<=[^\W_] )")
#: The end of a run of letters, which texts without spaces have too.
RUN_END = re.compile(r"(?<=[^\W\d_])(?=\W)|(?<=\d)(?= [^\W_])")

_KNOWN_PIECES = 400_000


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer, once per process; the texts are spread over Spark's tasks, not over threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class TokenCounter:
    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer, self.chunk, self.overlap = load_tokenizer(path), chunk, overlap
        self.known: dict[str, int] = {}

    def count_batch(self, texts: list[str]) -> list[int]:
        """Tokens of each text; distinct pieces of the whole batch are encoded once."""
        pieces = [None if len(t) > self.chunk else STABLE.split(t) for t in texts]
        new = {p if i == 0 else f" {p}" for ps in pieces if ps for i, p in enumerate(ps) if (i == 0 or p not in self.known)}
        new = list(new)
        if len(self.known) > _KNOWN_PIECES:
            self.known.clear()
            return self.count_batch(texts)
        encoded = {p: len(e) for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
        self.known.update((p[1:], n) for p, n in encoded.items() if p[:1] == " ")
        known = self.known
        return [self.count_long(t) if ps is None else encoded[ps[0]] + sum(map(known.__getitem__, ps[1:]))
                for t, ps in zip(texts, pieces)]

    def _offsets(self, text: str, start: int, stop: int) -> list[int]:
        return [start + a for a, _ in self.tokenizer.encode(text[start:stop], add_special_tokens=False).offsets]

    def count_long(self, text: str) -> int:
        """Encode overlapping chunks and join them where both agree for certain.

        A chunk ends its part at the first stable boundary of the overlap at
        which it and the next chunk both begin a token. If the overlap has none,
        it is doubled and both chunks are encoded again; at worst one chunk grows
        to the end of the text.
        """
        total, start = 0, 0
        while start < len(text):
            overlap = self.overlap
            while True:
                near, far = start + self.chunk, start + self.chunk + overlap
                if far >= len(text):
                    return total + len(self._offsets(text, start, len(text)))
                left = self._offsets(text, start, far)
                right = set(self._offsets(text, near, min(len(text), far + self.overlap)))
                begun = {a for a in left if a > near}
                # The last characters of an overlap may belong to a token that the chunk's end cut.
                join = next((m.start() for m in RUN_END.finditer(text, near + 1, far) if m.start() in begun and m.start() in right), None)
                if join is not None:
                    break
                overlap *= 2
            total += sum(a < join for a in left)
            start = join
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    No begin, end or other special tokens are added; their strings inside a
    text are read as the tokenizer file says. Null and empty texts have no bytes
    and no tokens. Other columns are ignored. ``tokenizer_file`` must be
    readable on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                tokens = counter.count_batch(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()),
                     pa.array([n > limit for n in tokens])], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
