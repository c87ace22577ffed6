"""Token ids of whole texts with a public tokenizer, one encoding per distinct word.

The supported tokenizers (word-end BPE with a white-space-free pre-tokenizer)
never join characters across white space, so a text's ids are its words' ids
in order. Each task therefore encodes every distinct word once, keeps the ids
of frequent words between batches, and assembles whole texts with numpy.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words whose ids a task remembers; on reaching it, the memory starts afresh.
REMEMBERED_WORDS = 800_000
# Bytes of text assembled at once; a longer text is handled alone.
SLICE_BYTES = 8 << 20

END_ID = 2

# Latin letters, then ASCII marks: the pre-tokenizer always cuts between the two.
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of the tokenizer file; the folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """How byte-level BPE writes the UTF-8 bytes of Latin-1 letters: shown bytes as they are,
    the others in order from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    letter = {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class WordEncoder:
    """Encodes string columns to flat uint32 ids and per-text counts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.latin = _byte_characters()

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word. Plain Latin words need no normaliser, so they go to the model itself."""
        match = _LATIN_WORD.fullmatch(word)
        if not match:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        letters, marks = match[1].lower(), match[2]
        if not letters.isascii():
            letters = letters.translate(self.latin)
        ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
        if marks:
            if marks not in self.marks:
                self.marks[marks] = array(
                    "I", self.tokenizer.encode(marks, add_special_tokens=False).ids).tobytes()
            ids += self.marks[marks]
        return ids

    def encode(self, column: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and each text's id count; every text ends with ``end_id`` if given."""
        column = column.fill_null("")
        # A sentence mark between a letter and white space is a token of its own; cutting it off
        # leaves fewer distinct words.
        cut = pc.replace_substring_regex(column, r"([A-Za-z])([.,])([ \n])", r"\1 \2\3")
        words = pc.ascii_split_whitespace(cut)
        coded = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy().astype(np.int64)
        code = coded.indices.to_numpy()[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.marks.clear()
        known = self.known
        for word in distinct:
            if word not in known:
                known[word] = self._encode_word(word)
        encoded = [known[word] for word in distinct]
        encoded.append(b"" if end_id is None else np.array([end_id], "<u4").tobytes())
        return lay_out(encoded, code, offsets)


def lay_out(encoded: list[bytes], code: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of texts given as word numbers, and each text's id count.

    ``encoded`` holds the ids of every distinct word and, last, what ends each text.
    """
    size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    pool, first = np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(size) - size
    code = np.insert(code, offsets[1:], len(encoded) - 1)
    length = size[code]
    total = np.concatenate([[0], np.cumsum(length)])
    take = np.repeat(first[code] - total[:-1], length) + np.arange(total[-1])
    return pool[take], np.diff(total[offsets + np.arange(len(offsets))])


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Many small strings and no reference cycles: searching for cycles would only cost time."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def encoded_slices(encoder: WordEncoder, column: pa.Array, end_id: int | None = END_ID
                   ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column's ids in slices of whole texts: (first row, ids, offsets)."""
    size = pc.binary_length(column.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64)
    before, row = np.concatenate([[0], np.cumsum(size)]), 0
    while row < len(column):
        end = int(np.searchsorted(before, before[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        with no_cycle_search():
            ids, counts = encoder.encode(column.slice(row, end - row), end_id)
        yield row, ids, np.concatenate([[0], np.cumsum(counts)])
        row = end
