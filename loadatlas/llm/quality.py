"""Quality rules: how far a text's characters and common words lie from its language.

Every text gets a histogram of character classes and one of common function
words. References are the same histograms summed over all texts of each
language. A text is kept when its Jensen-Shannon distance to the nearest
reference is small; texts with few words are judged on characters alone,
since their word histogram says little, and the word limit widens as texts get
shorter. Languages without a list of common words are judged on characters
too, by the texts that carry their label. Cheap base rules (too few words, too
much repetition) come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.textblocks import (IS_SPACE, TextBlock, hash_of, mix, run_hash, span_hash,
                                      text_blocks)

# Frequent function words of each reference language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was with as be by at are this from or an not have",
    "fr": "de la le et les des en un une du dans que qui pour pas sur par est au avec il plus ne se",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
}
SYMBOLS = b"#*$%&|<>"
END_MARKS = b".,;:!?"

# Largest character-class distance to a language reference that is kept.
MAX_CLASS_DISTANCE = 0.31
# The same for common words. A short text's histogram is noisy, so its limit is wider.
MAX_WORD_DISTANCE, WORD_NOISE = 0.25, 2.0
# Below this many words only the character classes are compared.
MIN_WORDS_FOR_HISTOGRAM = 50
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Character classes: lower case, upper case, digits, white space, sentence marks, other ASCII,
# letters beyond ASCII (counted by their first byte), and continuation bytes, which don't count.
N_CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[IS_SPACE] = 3
_CLASS[list(END_MARKS + b"'\"()-")] = 4
_CLASS[0xC0:], _CLASS[0x80:0xC0] = 6, 7
_IS_SYMBOL, _IS_MARK = np.zeros(256, bool), np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)], _IS_MARK[list(END_MARKS)] = True, True

VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
HISTOGRAM_SIZE = N_CLASSES + len(VOCABULARY) + 1

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = [*COUNTS, "base_failed", "divergence", "kept"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _duplicate_lines(block: TextBlock, prefix: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.starts[:-1], breaks + 1)
    start = start[start < len(block.data)]
    end = np.append(start[1:], len(block.data))
    cut = (end > start) & (block.data[end - 1] == 10)
    held = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, start)
    start, end = start[held], (end - cut)[held]
    owner = block.owner(start)
    keys = mix(span_hash(prefix, start, end) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    later = order[1:][keys[order][1:] == keys[order][:-1]]
    return np.bincount(owner[later], minlength=len(block))


def measure(block: TextBlock) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts in ``COUNTS`` and the histogram (classes, then common words) of every text."""
    n = len(block)
    start, end = block.words()
    owner = block.owner(start)
    n_words = np.bincount(owner, minlength=n)
    character = (block.data & 0xC0) != 0x80
    plain = block.prefix()
    words = span_hash(plain, start, end)

    repeat = np.zeros(len(words) + 1, np.int64)
    windows = run_hash(words, REPEAT_WINDOW)
    inside = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1:]) if len(windows) else []
    if len(inside):
        text = owner[inside].astype(np.uint64)
        found = inside[_repeated(mix(windows[inside] + text * np.uint64(0x9E3779B97F4A7C15)))]
        np.add.at(repeat, found, 1)
        np.add.at(repeat, found + REPEAT_WINDOW, -1)
    covered = np.cumsum(repeat[:-1]) > 0

    counts = {
        "n_words": n_words,
        "word_chars": block.sums(character & ~IS_SPACE[block.data]),
        "n_symbols": block.sums(_IS_SYMBOL[block.data]),
        "n_dup_lines": _duplicate_lines(block, plain, start),
        "n_repeat_words": np.bincount(owner[covered], minlength=n),
    }

    classes = _CLASS[block.data]
    text = np.repeat(np.arange(n), np.diff(block.starts))
    histogram = np.zeros((n, HISTOGRAM_SIZE), np.int64)
    histogram[:, :N_CLASSES] = np.bincount(text * 8 + classes, minlength=n * 8).reshape(n, 8)[:, :N_CLASSES]
    trimmed = end - (_IS_MARK[block.data[end - 1]] & (end - start > 1)) if len(end) else end
    folded = span_hash(block.prefix(fold_case=True), start, trimmed)
    known = np.array([hash_of(w, fold_case=True) for w in VOCABULARY])
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known[order], folded), len(known) - 1)]
    slot = np.where(known[at] == folded, at, len(known))
    size = len(known) + 1
    histogram[:, N_CLASSES:] = np.bincount(owner * size + slot, minlength=n * size).reshape(n, size)
    return counts, histogram


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) of each row of ``p`` to the histogram ``q``."""
    p = p / np.maximum(p.sum(axis=1, keepdims=True), 1)
    q = q / max(q.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def nearest_reference(histogram: np.ndarray, n_words: np.ndarray, langs: list[str | None],
                      references: dict[str, np.ndarray]) -> np.ndarray:
    """Divergence of each text from its nearest reference, as a share of the limits.

    1 is the limit of the stricter of both histograms; 0 is returned where
    there is no reference to compare with. A language without a word list is
    compared by characters, and only with texts labelled as such.
    """
    found = [np.full(len(histogram), np.inf)]
    labels = np.array([x or "" for x in langs], object)
    limit = np.maximum(MAX_WORD_DISTANCE, 0.1 + WORD_NOISE / np.sqrt(np.maximum(n_words, 1)))
    for lang, q in references.items():
        classes = _distance(histogram[:, :N_CLASSES], q[:N_CLASSES]) / MAX_CLASS_DISTANCE
        if lang in COMMON_WORDS:
            words = _distance(histogram[:, N_CLASSES:], q[N_CLASSES:]) / limit
            found.append(np.where(n_words >= MIN_WORDS_FOR_HISTOGRAM, np.maximum(classes, words), classes))
        else:
            found.append(np.where(labels == lang, classes, np.inf))
    nearest = np.min(found, axis=0)
    return np.where(np.isfinite(nearest), nearest, 0)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """One summed histogram per language, over all texts labelled with it.

    Labels are two or three lower-case letters; others and null add nothing.
    Each task adds up its own texts, so a row per task, language and histogram
    entry is shuffled.
    """

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for first, block in text_blocks(batch.column(0)):
                _, histogram = measure(block)
                own = labels[first: first + len(block)]
                for name in set(own):
                    total[name] = total.get(name, 0) + histogram[own == name].sum(axis=0)
        for name, sums in total.items():
            slot = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(slot), pa.string()), pa.array(slot),
                                              pa.array(sums[slot])], ["lang", "slot", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = (labelled.where(F.col("lang").rlike(r"^[a-z]{2,3}\z"))
            .mapInArrow(histograms, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
            .collect())  # languages x histogram size numbers, however many texts there are
    out: dict[str, np.ndarray] = {}
    for row in sorted(rows):
        out.setdefault(row.lang, np.zeros(HISTOGRAM_SIZE))[row.slot] = row.n
    return out


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang",
                        max_divergence: float = 1.0) -> DataFrame:
    """``docs`` with the counts in ``COUNTS``, ``base_failed``, ``divergence`` and ``kept``.

    Input columns of the same names are replaced. A null text counts as
    empty: it has no words, so it fails the base rules. Rows are neither
    joined nor shuffled, so repeated rows and null keys pass through as they
    are. Texts without a reference to compare with are judged by the base
    rules alone.
    """
    references = language_references(docs, text, lang)

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS)
                 + ", base_failed: boolean, divergence: double, kept: boolean>")
    def rules(column: pa.Array, langs: pa.Array) -> pa.Array:
        labels = langs.to_pylist()
        parts = {c: [np.zeros(0, np.int64)] for c in COUNTS}
        divergence = [np.zeros(0)]
        for first, block in text_blocks(column):
            counts, histogram = measure(block)
            for c in COUNTS:
                parts[c].append(counts[c])
            divergence.append(nearest_reference(histogram, counts["n_words"], labels[first: first + len(block)],
                                                references))
        counts = {c: np.concatenate(v) for c, v in parts.items()}
        distance = np.concatenate(divergence)
        failed = ((counts["n_words"] < MIN_WORDS)
                  | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
        found = [*counts.values(), failed, distance, ~failed & (distance <= max_divergence)]
        return pa.StructArray.from_arrays(list(map(pa.array, found)), names=ADDED)

    verdict = "verdict of the rules"
    return (docs.drop(*ADDED).withColumn(verdict, rules(F.col(text), F.col(lang).cast("string")))
            .select(*[docs[c] for c in docs.columns if c not in ADDED], f"`{verdict}`.*"))
