"""Words, lines and windows of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow string column is one long byte buffer with row offsets. A
``TextBlock`` views a run of its rows, and every helper here works on the
whole run with a handful of vector operations, so no Python object is made
per word. Hashes are position-independent 64-bit sums: the hash of a byte
string is the same wherever it occurs, in any task and any run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; one longer text forms a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; A-Z share those of a-z when folding case."""
    values = np.random.default_rng(20240229).integers(1, 1 << 64, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, _U)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    up, down = _powers(max(BLOCK_BYTES, 1 << int(n).bit_length()))
    return up[: n + 1], down[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> _U(30))
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


class TextBlock:
    """Texts laid end to end: ``data`` bytes, ``starts`` with one offset per text and the end."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def prefix(self, fold_case: bool = False) -> np.ndarray:
        """Running hash sums; ``span_hash`` turns two of them into a substring's hash."""
        out = np.zeros(len(self.data) + 1, _U)
        terms = _VALUES[fold_case][self.data]
        terms *= powers(len(self.data))[0][:-1]
        np.cumsum(terms, out=out[1:])
        return out

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each (sorted) byte position lies in."""
        counts = np.diff(np.searchsorted(positions, self.starts))
        return np.repeat(np.arange(len(self)), counts)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of bytes other than ASCII white space."""
        solid = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = True
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | edge[1:-1]
        last[:-1] &= ~solid[1:] | edge[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one number per byte."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.starts[1:]] - total[self.starts[:-1]]


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end)."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix) - 1)[1][start])


def hash_of(word: str, fold_case: bool = False) -> np.uint64:
    """The hash that ``span_hash`` gives this string inside any text."""
    data = np.frombuffer(word.encode(), np.uint8)
    prefix = TextBlock(data, np.array([0, len(data)])).prefix(fold_case)
    return span_hash(prefix, np.array([0]), np.array([len(data)]))[0]


def run_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive hashes (one value per start, in order)."""
    size = len(hashes) - n + 1
    out = np.zeros(max(size, 0), _U)
    for i in range(n if size > 0 else 0):
        out *= _U(_BASE)
        out += hashes[i: i + size]
    return mix(out)


def shingle_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every distinct run of ``n`` words, A-Z folded, sorted by both.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    start, end = block.words()
    owner = block.owner(start)
    words = span_hash(block.prefix(fold_case=True), start, end)
    runs = run_hash(words, n)
    inside = owner[: len(runs)] == owner[n - 1:] if len(runs) else np.zeros(0, bool)
    text, hashes = owner[: len(runs)][inside], runs[inside]
    count = np.bincount(owner, minlength=len(block))
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        whole = [run_hash(words[first[i]: first[i] + count[i]], count[i])[0] for i in short]
        text, hashes = np.append(text, short), np.append(hashes, np.array(whole, np.uint64))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset: column.offset + len(column) + 1].astype(np.int64)
    buffer = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buffer[starts[0]: starts[-1]], starts - starts[0]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, TextBlock]]:
    """Cut a column into blocks of whole texts: (first row, block)."""
    data, starts = text_buffers(column)
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, TextBlock(data[starts[row]: starts[end]], starts[row: end + 1] - starts[row])
        row = end
