"""Word hashes of whole Arrow text columns, computed with numpy over UTF-8 bytes.

A word's hash is a polynomial in its bytes, so one pass over a block of bytes
hashes all words in it; no Python object is made per word. Texts of any length
are hashed in blocks that end between words, so memory follows the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _lowered() -> np.ndarray:
    table = np.arange(256)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def _codes(word_bytes: np.ndarray) -> np.ndarray:
    """A random 64-bit code per byte, equal for both cases of A-Z; 0 for bytes between words."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)[_lowered()]
    codes[~word_bytes] = 0
    return codes


_BYTES = np.arange(256)
#: Words are runs of anything but spaces and the control characters from tab to carriage return.
SPACED = _codes(~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))))
#: Words are runs of digits, letters and all characters from U+0080 on.
ALPHANUMERIC = _codes((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
                      | ((_lowered() >= 0x61) & (_lowered() <= 0x7A)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_RADIX, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's index, the run's bytes, and the offset of each row
    in them with the end appended. Null texts count as empty; a longer text
    comes alone and whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start byte of every word, and each row's first word index with the end appended."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        stop = min(len(data), at + BLOCK_BYTES)
        if stop < len(data):
            inside = np.flatnonzero(codes[data[at:stop]] == 0)
            if len(inside):
                stop = at + int(inside[-1]) + 1
            else:  # one word longer than a block
                while stop < len(data) and codes[data[stop]]:
                    stop += 1
        block = codes[data[at:stop]]
        word = block != 0
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        begins[edges] = word[edges]
        first = np.flatnonzero(begins)
        if len(first):
            up, down = (_UP, _DOWN) if len(block) <= BLOCK_BYTES else (_powers(_RADIX, len(block)), _powers(_INVERSE, len(block)))
            hashes.append(mix(np.add.reduceat(block * up[:len(block)], first) * down[first]))
            starts.append(first + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.searchsorted(starts, offsets)


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words of one text.

    A text with fewer words, but not none, has its whole sequence as one
    shingle; a text without words has none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * _PLACES[i]
    return np.unique(mix(total))
