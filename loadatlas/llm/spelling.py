"""Spelling variants: words that one edit turns into each other, hung on the most common one.

Two words are near if one inserted, deleted or replaced character separates
them. Candidates come from pivotal grams. Every word has its bigrams in one
order, rare ones first; its three rarest form its prefix, and two of the prefix
that don't overlap are its pivots. One edit spoils at most one of two bigrams
that don't overlap, so of two near words, the pivots of one meet the prefix of
the other: of the word whose prefix ends earlier in the order. The edit lies on
one side of such a pivot, so on the other side the words agree and the pivot
has the same place. Pivots are therefore looked up together with all that stands
before them, or after them, and with the lengths that one edit allows. What
meets is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import xor
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.components import stored

MIN_LENGTH, MIN_COUNT = 6, 5
# A word counts as a variant of a near word that is at least this many times as frequent.
FORM_RATIO = 5
# One edit reaches two bigrams, so three hold at least one that is untouched.
PREFIX_GRAMS = 3
# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 1 << 18

# Runs of [A-Za-z] and U+00C0 to U+00FF in UTF-8, with A-Z lower-cased.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` (occurrences) of all maximal runs of letters up to U+00FF, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    held.update(_RUN.findall(value.as_buffer().to_pybytes().lower()))
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held.clear()
        yield counted(held)

    def counted(held: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array(held.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def pivots(ranks: np.ndarray) -> tuple[int, int]:
    """Places of the two non-overlapping prefix bigrams with the smallest sum of ranks.

    ``ranks`` holds the place of each of the word's bigrams in the common
    order. Going through the word, the best partner for a bigram is the best
    one seen at least two places before it.
    """
    last = np.sort(ranks)[PREFIX_GRAMS - 1]
    best, chosen = np.inf, (0, 0)
    partner = -1  # the rarest prefix bigram that ends before the current one starts
    for at in range(2, len(ranks)):
        if ranks[at - 2] <= last and (partner < 0 or ranks[at - 2] < ranks[partner]):
            partner = at - 2
        if partner >= 0 and ranks[at] <= last and ranks[at] + ranks[partner] < best:
            best, chosen = ranks[at] + ranks[partner], (partner, at)
    return chosen


def _bigrams(word: str) -> np.ndarray:
    codes = np.frombuffer(word.encode("latin-1"), np.uint8).astype(np.int64)
    return codes[:-1] * 256 + codes[1:]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a before b, of distinct words in ``word`` that one edit separates.

    Words have at least four letters, none above U+00FF.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                np.add.at(total, _bigrams(word), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["gram", "n"])

    # There are at most 90 letters, so at most 8,100 bigrams.
    grams = words.select("word").mapInArrow(tally, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    order = np.zeros(1 << 16, np.int64)
    order[[row.gram for row in grams.orderBy("n", "gram").collect()]] = np.arange(grams.count())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for word in batch.column(0).to_pylist():
                ranks, code = order[_bigrams(word)], word.encode("latin-1")
                last, chosen = int(np.sort(ranks)[PREFIX_GRAMS - 1]), pivots(ranks)
                odd = reduce(xor, (1 << (c & 31) for c in code))  # letters that occur an odd number of times
                for at in np.flatnonzero(ranks <= last).tolist():
                    for side in (crc32(code[: at + 2]), crc32(code[at:], 1)):
                        out.append((word, len(word), side, odd, last, at in chosen))
            columns = list(zip(*out)) or [()] * 6
            types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["word", "length", "side", "odd", "last", "pivot"])

    prefixes = stored(words.select("word").mapInArrow(
        describe, "word string, length int, side long, odd long, last int, pivot boolean"), "prefixes")
    lengths = F.explode(F.sequence(F.col("length") - 1, F.col("length") + 1)).alias("length")
    sought = prefixes.where("pivot").select(F.col("word").alias("sought"), F.col("odd").alias("sought_odd"),
                                            F.col("last").alias("sought_last"), "side", lengths)
    # One edit changes how often at most two letters occur.
    met = sought.join(prefixes, ["side", "length"]).where(
        (F.col("sought_last") <= F.col("last")) & (F.bit_count(F.col("odd").bitwiseXOR(F.col("sought_odd"))) <= 2)
        & (F.levenshtein("sought", "word", 1) == 1))
    return met.select(F.least("sought", "word").alias("a"), F.greatest("sought", "word").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles the steps taken. A form is several times as frequent as
    its word, so chains are short.
    """
    reached = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further, "root").select("word", "root", "next"), "roots")
        reached = step.select("word", F.col("next").alias("root"))
        if step.where("root <> next").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word of the texts.

    Words are runs of letters up to U+00FF with A-Z lower-cased, of at least
    ``min_length`` characters (four or more) and ``min_count`` occurrences.
    ``n_near`` counts the near words. ``form`` is the most frequent of them
    (ties: first in code-point order) if it occurs at least ``FORM_RATIO``
    times as often as the word, else null; ``root`` is reached by following
    forms, the word itself if it has none. Null and empty texts have no words;
    repeated rows count each time; a table without words gives an empty result.
    """
    if min_length < 4:
        raise ValueError("pivotal grams need words of at least four letters")
    words = stored(word_counts(docs, text).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)),
                   "words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
    around = (both.select("p.*").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
              .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
                  (-F.col("near_n")).alias("m"), "near")).alias("top")))
    is_form = -F.col("top.m") >= FORM_RATIO * F.col("n")
    described = stored(words.join(around, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("top.m")).alias("form_n")), "forms")
    return described.join(_roots(described), "word").select("word", "form", "root", "n", "n_near", "form_n")
