"""Words and word windows of whole texts as 64-bit hashes, many texts at once.

Texts stay in the UTF-8 buffer that Arrow hands over; numpy finds the words and
hashes them without making a Python string for each.  A word's hash is the
difference of two prefix sums of a polynomial over its bytes, so every word
costs the same whatever its length.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer single text is one block.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


def white_space_words() -> np.ndarray:
    """Byte table of words between white space."""
    table = np.ones(256, bool)
    table[list(_SPACES)] = False
    return table


def alphanumeric_words() -> np.ndarray:
    """Byte table of words of ASCII letters, digits and any non-ASCII characters."""
    table = np.zeros(256, bool)
    table[128:] = True
    for first, last in (b"09", b"az", b"AZ"):
        table[first:last + 1] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``row + i``."""
    row: int
    data: np.ndarray      # the texts' bytes
    border: np.ndarray    # where each text starts in them, then their number
    first: np.ndarray     # index of each text's first word, then the number of words
    start: np.ndarray     # byte at which a word starts
    end: np.ndarray       # byte after its last
    hash: np.ndarray

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every window of ``n`` words inside one text."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.full(count, n, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + self.hash[i:i + count]
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(text[:count] == text[n - 1:])
        return mix(total[at]), at


class WordHasher:
    def __init__(self, word_bytes: np.ndarray):
        self.word_bytes = word_bytes
        code = np.arange(256, dtype=np.uint64)
        code[65:91] += np.uint64(32)
        self.code = mix(code + np.uint64(1))
        self._grow(BLOCK_BYTES)

    def _grow(self, n: int) -> None:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            powers = np.full(n + 1, base, np.uint64)
            powers[0] = 1
            setattr(self, name, np.multiply.accumulate(powers))

    def blocks(self, texts: pa.Array) -> Iterator[Block]:
        """The words of ``texts`` in order; a null text has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if not len(texts):
            return
        if texts.null_count:
            texts = texts.fill_null("")
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
            yield self._block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
            row = stop

    def _block(self, row: int, data: np.ndarray, border: np.ndarray) -> Block:
        if len(data) >= len(self.up):
            self._grow(len(data))
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = self.word_bytes[data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        starts[border] |= inside[border]
        filled = border[border > 0] - 1
        ends[filled] |= inside[filled]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.code[data] * self.up[:len(data)], out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * self.down[start])
        return Block(row, data, border, np.searchsorted(start, border), start, end, hashes)
