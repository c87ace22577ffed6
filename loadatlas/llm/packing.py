"""Pack documents into fixed-length token sequences by minimum bin slack.

Each document is encoded and cut into full windows and one remainder. A task
then fills one window after another: it takes the longest remaining piece and
solves a subset-sum over the other lengths for the multiset that comes
closest to the free space. Reachable sums are the bits of one integer, so
adding a length is a shift and an OR, and walking the saved bit sets
backwards yields how many pieces of each length to take. Space that no
multiset fills is filled by cutting a piece, and the last tokens of a task go
into sequences of power-of-two lengths, which need no padding.

Tasks pack their own documents: nothing is shuffled, and a task holds the ids
of about a thousand windows at a time.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.token_ids import WordEncoder, encoded_slices

CAPACITY = 4096
# Windows' worth of tokens gathered before packing starts.
LOT_WINDOWS = 1024

Piece = tuple[int, int, int, np.ndarray]  # document, start in it, its token count, ids


def fullest_multiset(counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near ``space`` as can be.

    ``counts`` says how many pieces of each length there are. Lengths are
    tried from the longest; the search ends once ``space`` itself is reachable.
    """
    mask, goal = (1 << (space + 1)) - 1, 1 << space
    reachable, steps = 1, []
    for length in sorted(counts, reverse=True):
        left, batch = min(counts[length], space // length), 1
        while left > 0:  # counts in powers of two: every number up to the count can be formed
            take = min(batch, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & mask
            left, batch = left - take, batch * 2
        if reachable & goal:
            break
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class _Packer:
    """Fills windows from the pieces added so far; hands out (sequence, offset, piece)."""

    def __init__(self, capacity: int):
        self.capacity, self.sequence, self.tokens = capacity, 0, 0
        self.pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        self.pieces[len(piece[3])].append(piece)
        self.tokens += len(piece[3])

    def _take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def _window(self, size: int) -> Iterator[tuple[int, int, Piece]]:
        """Fill one sequence of exactly ``size`` tokens; at least as many must remain."""
        fitting = [n for n in self.pieces if n <= size]
        taken = [self._take(max(fitting))] if fitting else []
        space = size - sum(len(p[3]) for p in taken)
        if space:
            for length, n in fullest_multiset({k: len(v) for k, v in self.pieces.items() if k <= space},
                                              space).items():
                taken += [self._take(length) for _ in range(n)]
                space -= length * n
        while space:
            doc, start, total, ids = self._take(min((n for n in self.pieces if n > space),
                                                    default=max(self.pieces, default=0)))
            taken.append((doc, start, total, ids[:space]))
            if len(ids) > space:
                self.add((doc, start + space, total, ids[space:]))
            space -= len(taken[-1][3])
        offset = 0
        for piece in taken:
            yield self.sequence, offset, piece
            offset += len(piece[3])
        self.sequence += 1

    def full_windows(self) -> Iterator[tuple[int, int, Piece]]:
        while self.tokens >= self.capacity:
            yield from self._window(self.capacity)

    def rest(self) -> Iterator[tuple[int, int, Piece]]:
        yield from self.full_windows()
        while self.tokens:
            yield from self._window(1 << (self.tokens.bit_length() - 1))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, and at which offset.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``, and ``ids`` (little-endian 32-bit) if
    ``with_ids``. Null and empty texts are one end id. Rows with a null or
    repeated key are packed like any other; other input columns are ignored.
    ``capacity`` must be a power of two.
    """
    key_type = docs.schema[doc_id].dataType.simpleString()
    schema = (f"doc_id {key_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids binary" * with_ids)
    names = [part.split()[0] for part in schema.split(", ")]

    def rows(placed: list[tuple[int, int, Piece]], keys: list) -> pa.RecordBatch:
        base = TaskContext.get().partitionId() << 32
        data = [[keys[p[0]] for _, _, p in placed], [p[1] for _, _, p in placed],
                [len(p[3]) for _, _, p in placed], [zlib.crc32(p[3]) for _, _, p in placed],
                [p[2] for _, _, p in placed], [base + s for s, _, _ in placed],
                [o for _, o, _ in placed]]
        columns = [pa.array(data[0], key_arrow), *(pa.array(x, pa.int64()) for x in data[1:])]
        if with_ids:
            columns.append(pa.array([p[3].tobytes() for _, _, p in placed], pa.binary()))
        return pa.RecordBatch.from_arrays(columns, names)

    key_arrow = None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal key_arrow
        encoder, packer, keys = WordEncoder(tokenizer), _Packer(capacity), []
        for batch in batches:
            key_arrow = batch.column(0).type
            first = len(keys)
            keys += batch.column(0).to_pylist()
            for row, ids, offsets in encoded_slices(encoder, batch.column(1)):
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    for start in range(a, b, capacity):
                        packer.add((first + row + i, start - a, b - a, ids[start: min(start + capacity, b)]))
                if packer.tokens >= capacity * LOT_WINDOWS:
                    yield rows(list(packer.full_windows()), keys)
        if packer.tokens:
            yield rows(list(packer.rest()), keys)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, schema)
