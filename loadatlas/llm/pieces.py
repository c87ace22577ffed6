"""SentencePiece BPE encoding by matching the whole vocabulary against a suffix array.

Pieces never reach from a word into the space before the next one, so a
batch is indexed as its distinct words. A suffix array of those words turns
the search for a piece into two binary searches, which give every place
where it occurs. The occurrences, sorted by position, are the edges that
merging looks up: words start as characters, and each round joins the
neighbours whose common piece ranks best, until no edge spans two of them.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.repeated_passages import suffix_order
from loadatlas.llm.token_ids import REMEMBERED_WORDS, lay_out, no_cycle_search

SPACE = "▁"
SLICE_BYTES = 4 << 20
# Words with more characters are merged one by one with a heap.
LONG_WORD = 64
_NO_PIECE = -np.inf
# One of these code points, which no text should hold, separates words while they are split.
_SEPARATORS = [chr(c) for c in range(0xFDD0, 0xFDF0)]


class PieceVocabulary:
    """Pieces, scores and byte ids of a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        fixed = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(count)]
        self.ids = np.array([i for i in range(count) if not fixed[i]])
        pieces = [model.id_to_piece(int(i)).encode() for i in self.ids]
        self.score = np.array([model.get_score(int(i)) for i in self.ids])
        self.length = np.array([len(p) for p in pieces])
        width = -(-int(self.length.max()) // 8)
        letters = np.array([list(p.ljust(8 * width, b"\0")) for p in pieces], np.uint8)
        inside = np.where(np.arange(8 * width) < self.length[:, None], 255, 0).astype(np.uint8)
        self.words, self.masks = letters.view(">u8").astype(np.uint64), inside.view(">u8").astype(np.uint64)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # What each id stands for in a text.
        self.spelling = [b""] * count
        for i, piece in zip(self.ids, pieces):
            self.spelling[i] = piece.replace(SPACE.encode(), b" ")
        for b, i in enumerate(self.byte_ids):
            self.spelling[i] = bytes([b])

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a piece occurs: sorted keys (64 * position + length), piece numbers."""
        n, width = len(text), self.words.shape[1]
        order = suffix_order(text, np.arange(n), 8 * width)
        padded = np.concatenate([text, np.zeros(8 * width + 8, np.uint8)])
        word = np.zeros(n + 8 * width, np.uint64)
        for i in range(8):
            word = (word << np.uint64(8)) | padded[i: i + len(word)]

        def first(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), n)
            while (searching := np.flatnonzero(low < high)).size:
                middle = (low[searching] + high[searching]) // 2
                before = np.zeros(len(searching), bool)
                equal = np.ones(len(searching), bool)
                for k in range(width):
                    found = word[order[middle] + 8 * k] & self.masks[searching, k]
                    before |= equal & (found < self.words[searching, k])
                    equal &= found == self.words[searching, k]
                before |= equal & after
                low[searching] = np.where(before, middle + 1, low[searching])
                high[searching] = np.where(before, high[searching], middle)
            return low

        begin, end = first(after=False), first(after=True)
        count = end - begin
        piece = np.repeat(np.arange(len(count)), count)
        place = order[np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        keys = place * 64 + self.length[piece]
        ordered = np.argsort(keys)
        return keys[ordered], piece[ordered]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word (little-endian 32-bit)."""
        if not words:
            return []
        text = np.frombuffer(b"\xff".join(w.encode() for w in words) + b"\xff", np.uint8)
        keys, piece = self.occurrences(text)

        def edge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """The piece that spells [start, end), or -1."""
            wanted = np.where(end - start < 64, start * 64 + end - start, -1)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            return np.where(keys[at] == wanted, piece[at], -1) if len(keys) else np.full(len(start), -1)

        stop = text == 255
        start = np.flatnonzero(((text & 0xC0) != 0x80) & ~stop)
        word = np.cumsum(stop)[start]
        end = np.append(start[1:], len(text))
        last = np.append(word[1:] != word[:-1], True)
        end = np.where(last, np.flatnonzero(stop)[word], end)
        ids = np.full(len(text), -1, np.int64)

        def settle(start: np.ndarray, end: np.ndarray) -> None:
            found = edge(start, end)
            ids[start[found >= 0]] = self.ids[found[found >= 0]]
            for a, b in zip(start[found < 0], end[found < 0]):  # characters outside the vocabulary
                ids[a:b] = self.byte_ids[text[a:b]]

        long = np.bincount(word, minlength=len(words)) > LONG_WORD
        for w in np.flatnonzero(long):
            settle(*self._merge_long(start[word == w], end[word == w], edge))
        keep = ~long[word]
        start, end, word = start[keep], end[keep], word[keep]
        score = self._pair_scores(start, end, word, np.arange(len(start)), edge)
        while len(start):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            best = np.repeat(np.maximum.reduceat(score, first), size)
            done = best == _NO_PIECE
            if done.any():
                settle(start[done], end[done])
                start, end, word, score, best = (x[~done] for x in (start, end, word, score, best))
                if not len(start):
                    break
            chosen = np.flatnonzero(score == best)
            chosen = chosen[np.append(True, word[chosen][1:] != word[chosen][:-1])]  # the leftmost
            end[chosen] = end[chosen + 1]
            left = np.ones(len(start), bool)
            left[chosen + 1] = False
            at = chosen - np.arange(len(chosen))  # one entry before each of them is gone
            start, end, word, score = start[left], end[left], word[left], score[left]
            changed = np.unique(np.concatenate([at, np.maximum(at - 1, 0)]))
            score[changed] = self._pair_scores(start, end, word, changed, edge)
        counts = np.add.reduceat(ids >= 0, np.append(0, np.flatnonzero(stop)[:-1] + 1))
        flat, bounds = ids[ids >= 0].astype("<u4").tobytes(), np.append(0, np.cumsum(counts)) * 4
        return [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _pair_scores(self, start, end, word, i, edge) -> np.ndarray:
        """Score of joining symbol ``i`` with the next one of its word."""
        following = np.minimum(i + 1, len(start) - 1)
        found = edge(start[i], end[following])
        joined = (found >= 0) & (following > i) & (word[following] == word[i])
        return np.where(joined, self.score[found], _NO_PIECE)

    def _merge_long(self, start, end, edge) -> tuple[np.ndarray, np.ndarray]:
        """The same merging for one long word: a heap holds the pairs that can be joined."""
        n = len(start)
        begins, ends = start.tolist(), end.tolist()
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap: list[tuple[float, int, int]] = []

        def offer(left: np.ndarray) -> None:
            left = [i for i in left if i >= 0 and after[i] < n]
            spans = [(begins[i], ends[after[i]]) for i in left]
            if spans:
                found = edge(*np.array(spans).T)
                for i, (_, stop), p in zip(left, spans, found):
                    if p >= 0:
                        heapq.heappush(heap, (-self.score[p], i, stop))

        offer(range(n - 1))
        while heap:
            _, i, stop = heapq.heappop(heap)
            if not alive[i] or after[i] >= n or ends[after[i]] != stop:
                continue  # one of the two has been joined otherwise
            j = after[i]
            ends[i], after[i], alive[j] = ends[j], after[j], False
            if after[i] < n:
                before[after[i]] = i
            offer([i, before[i]])
        kept = np.flatnonzero(alive)
        return np.array(begins)[kept], np.array(ends)[kept]


class PieceEncoder:
    """Encodes string columns; remembers the ids of words between batches."""

    def __init__(self, path: str):
        self.vocabulary, self.known = PieceVocabulary(path), {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and each text's id count. Null and empty texts have none."""
        column = column.fill_null("")
        separator = next(s for s in _SEPARATORS if not pc.any(pc.match_substring(column, s)).as_py())
        marked = pc.binary_join_element_wise(
            pc.if_else(pc.equal(column, ""), "", SPACE), pc.replace_substring(column, " ", SPACE), "")
        cut = pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", rf"\1{separator}{SPACE}")
        words = pc.split_pattern(cut, separator)
        coded, offsets = words.values.dictionary_encode(), words.offsets.to_numpy().astype(np.int64)
        code = coded.indices.to_numpy()[offsets[0]: offsets[-1]]
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self.vocabulary.encode_words(new)))
        return lay_out([*(self.known[w] for w in distinct), b""], code, offsets - offsets[0])

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that encoding puts first."""
        spelled = b"".join([self.vocabulary.spelling[i] for i in ids.tolist()])
        return spelled.removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text",
                  with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids_crc32`` and ``restored`` for every row.

    ``restored`` tells whether decoding gives back the text (a literal
    "lower one eighth block" comes back as a space). ``with_ids`` adds the
    ids as little-endian 32-bit integers. Null and empty texts have no
    pieces; null and repeated keys are passed through.
    """
    key = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {key}, n_pieces long, ids_crc32 long, restored boolean" + ", ids binary" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            texts = batch.column(1)
            size = pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False)
            group = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
            edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else []
            for row, stop in zip(edges, [*edges[1:], len(texts)]):
                part = texts.slice(row, stop - row)
                with no_cycle_search():
                    ids, counts = encoder.encode(part)
                    ends = np.cumsum(counts)
                    spans = [ids[a:b] for a, b in zip((ends - counts).tolist(), ends.tolist())]
                    restored = [encoder.decode(s) == (t or "").replace(SPACE, " ")
                                for s, t in zip(spans, part.to_pylist())]
                columns = [batch.column(0).slice(row, stop - row), pa.array(counts, pa.int64()),
                           pa.array([zlib.crc32(s) for s in spans], pa.int64()), pa.array(restored)]
                if with_ids:
                    columns.append(pa.array([s.tobytes() for s in spans], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, schema)
