"""Documents joined by the Jaccard similarity of their word n-gram sets, without missing a link.

The n-grams of every set stand in one order for the whole corpus, rare ones
first. Two sets that are similar enough then share one of their leading
n-grams, so only those are joined. A pair goes on if

* the sizes are close enough (length filter), and
* the n-grams before the shared one, which the two sets don't have in common,
  and those after it differ in few enough places (positional and suffix
  filter). Each row carries a sketch of what follows its n-gram: 512 bits, each
  telling whether an odd number of n-grams fall on it. Two sketches never
  differ in more bits than the sets differ in n-grams.

What passes is confirmed once on the full sets. Equal sets count as one.

Only groups are wanted, so a group of very many similar texts needs no pair
for each two of them: a few rounds, while they find links, compare each set with
one drawn set for each of its n-grams, and the full join then looks between the
groups found only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.components import joined_components, stored
from loadatlas.llm.exchange import MESSAGE, answers_to, bucket_of, find, messages, received
from loadatlas.llm.textblocks import mix, shingle_sets, text_blocks
from loadatlas.operators.joins import sized_broadcast

NGRAM_WORDS = 5
SIMILARITY_PERCENT = 80
SHARD_BYTES = 8 << 20
SKETCH_WORDS = 8
# Rounds that compare each set with a drawn one for each n-gram, before the full join.
STAR_ROUNDS, STAR_ROWS = 4, 64
# Rows of one n-gram that meet in one task; longer lists are dealt to several.
LIST_ROWS = 4096
BROADCAST_LIMIT = 32 << 20

_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
_LEADING = "shingle long, set_id long, size int, at int, " + ", ".join(f"{s} long" for s in _SKETCH)


def set_ids(hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """An id for each set, equal for equal sets; ``size`` gives the length of each run of hashes."""
    first = np.cumsum(size) - size
    return mix(np.add.reduceat(mix(hashes), first) + size.astype(np.uint64)).view(np.int64)


def ngram_set_ids(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (null for empty sets) of every row of (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1)):
                text, hashes = shingle_sets(block, words)
                size = np.bincount(text, minlength=len(block))
                ids = np.zeros(len(block), np.int64)
                if len(hashes):
                    ids[size > 0] = set_ids(hashes, size[size > 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)), pa.array(size, pa.int64()), pa.array(ids, mask=size == 0)],
                    ["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of every text that has a word."""

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                text, hashes = shingle_sets(block, words)
                if not len(hashes):
                    continue
                size = np.bincount(text)
                size = size[size > 0]
                edges = pa.array(np.append(0, np.cumsum(size)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(hashes, size)), pa.ListArray.from_arrays(edges, pa.array(hashes.view(np.int64)))],
                    ["set_id", "shingles"])

    return docs.select("text").mapInArrow(read_sets, "set_id long, shingles array<long>")


def _suffix_sketches(hashes: np.ndarray) -> np.ndarray:
    """Row i: the parities of hashes i, i+1, ... to the very end; the last row is empty."""
    mixed = mix(hashes)
    bits = np.zeros((len(hashes) + 1, SKETCH_WORDS), np.uint64)
    bits[np.arange(len(hashes)), (mixed >> np.uint64(6)) % np.uint64(SKETCH_WORDS)] = np.uint64(1) << (
        mixed & np.uint64(63))
    return np.bitwise_xor.accumulate(bits[::-1], axis=0)[::-1]


def leading_shingles(docs: DataFrame, words: int, percent: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The leading n-grams of every text's set that other texts of (doc_id, text) hold too.

    Columns: ``shingle``, ``set_id``, ``size`` of the set, ``at`` (place in the
    set, rare n-grams first) and the sketch of the n-grams behind that place.
    Shards of texts ask for the number of sets that hold each n-gram, one
    entry for each distinct n-gram of the shard.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    dealt = docs.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"))

    def ask(table: pa.Table) -> pa.Table:
        none = [np.zeros(0, np.uint64)]
        hashes = np.concatenate(none + [shingle_sets(block, words)[1] for _, block in text_blocks(table["text"])])
        keys, count = np.unique(hashes, return_counts=True)
        return messages(table["shard"][0].as_py(), keys, shards, keys.astype(np.uint32), count.astype(np.int32))

    def count_sets(table: pa.Table) -> pa.Table:
        keys, count, row = received(table, np.uint32, np.int32)
        distinct, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, count, len(distinct)).astype(np.int64)[which]
        common = total > 1
        return answers_to(table, row[common], keys[common], total[common])

    def lead(key: tuple, table: pa.Table, answers: pa.Table) -> Iterator[pa.RecordBatch]:
        low, count, row = received(answers, np.uint32, np.int64)
        known = (answers["bucket"].to_numpy().astype(np.uint64)[row] << np.uint64(32)) | low
        order = np.argsort(known)
        known, count = known[order], count[order]
        out = [[] for _ in range(4 + SKETCH_WORDS)]
        for _, block in text_blocks(table["text"]) if table.num_rows else ():
            text, hashes = shingle_sets(block, words)
            if not len(hashes):
                continue
            place, common = find(known, (bucket_of(hashes, shards) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF)))
            held_by = np.where(common, count[place], 1) if len(known) else np.ones(len(hashes), np.int64)
            order = np.lexsort((hashes, held_by, text))  # one order for the whole corpus
            hashes, common = hashes[order], common[order]
            size = np.bincount(text)
            size = size[size > 0]
            ids = set_ids(hashes, size)
            owner = np.repeat(np.arange(len(size)), size)
            end = np.cumsum(size)
            at = np.arange(len(hashes)) - (end - size)[owner]
            keep = np.flatnonzero(common & (at <= size[owner] * (100 - percent) // 100))
            after = _suffix_sketches(hashes)
            sketch = (after[keep + 1] ^ after[end[owner[keep]]]).view(np.int64)
            for column, values in zip(out, [hashes[keep].view(np.int64), ids[owner[keep]],
                                            size[owner[keep]].astype(np.int32), at[keep].astype(np.int32), *sketch.T]):
                column.append(values)
        types = [np.int64, np.int64, np.int32, np.int32] + [np.int64] * SKETCH_WORDS
        names = ["shingle", "set_id", "size", "at", *_SKETCH]
        return pa.table({n: np.concatenate([np.zeros(0, t), *c]) for n, t, c in zip(names, types, out)})

    answers = dealt.groupBy("shard").applyInArrow(ask, MESSAGE).groupBy("bucket").applyInArrow(count_sets, MESSAGE)
    return dealt.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(lead, _LEADING)


def _may_be_similar(x: str, y: str, percent: int, first: bool) -> Column:
    """Length, positional and suffix filter for two rows of one n-gram, given by their aliases.

    Never false for two similar enough sets; with ``first``, for the first n-gram that they share.
    """
    size = [F.col(f"{r}.size") for r in (x, y)]
    bits = [F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in _SKETCH]
    at = F.col(f"{x}.at"), F.col(f"{y}.at")
    # What stands before the first shared n-gram is not shared at all.
    differing = reduce(lambda a, b: a + b, bits, at[0] + at[1] if first else F.abs(at[0] - at[1]))
    return ((100 * F.least(*size) >= percent * F.greatest(*size))
            & (differing * (100 + percent) <= (100 - percent) * (size[0] + size[1])))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _pair(x: str, y: str) -> list[Column]:
    ids = F.col(f"{x}.set_id"), F.col(f"{y}.set_id")
    return [F.least(*ids).alias("a"), F.greatest(*ids).alias("b")]


def _largest_groups(rows: DataFrame) -> DataFrame:
    """``shingle``, its ``largest`` component and its number of rows, where it has several components."""
    return (rows.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
            .where("parts > 1").select("shingle", F.col("top.component").alias("largest"), "n"))


def _star_pairs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each set with one drawn set for each of its n-grams, if that is in another component.

    Long lists are dealt into stars of about ``STAR_ROWS`` sets, anew each turn.
    """
    grouped = (rows.join(_largest_groups(rows), "shingle")
               .withColumn("draw", F.xxhash64("set_id", F.lit(turn)))
               .withColumn("star", F.pmod("draw", F.ceil(F.col("n") / STAR_ROWS))))
    centre = F.min(F.struct("draw", "set_id", "component", "size", "at", *_SKETCH)).alias("m")
    centres = grouped.groupBy("shingle", "star").agg(centre).select("shingle", "star", "m.*")
    return (grouped.alias("x").join(centres.alias("y"), ["shingle", "star"])
            .where(F.expr("x.component <> y.component") & _may_be_similar("x", "y", percent, first=False))
            .select(*_pair("x", "y")).distinct())


def _all_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Every pair of sets in different components that the filters let through.

    The largest component of an n-gram isn't matched with itself, so a large
    group costs a row per set. Long lists are dealt to several tasks.
    """
    grouped = rows.join(_largest_groups(rows), "shingle").withColumn(
        "slots", F.ceil(F.col("n") / LIST_ROWS).cast("int"))
    x = grouped.where("component <> largest").withColumn("slot", F.explode(F.sequence(F.lit(1), F.col("slots"))))
    y = grouped.withColumn("slot", F.pmod(F.xxhash64("set_id"), F.col("slots")).cast("int") + 1)
    # The smaller of two similar sets needs fewer leading n-grams than the larger one.
    early = [F.col(f"{r}.at") <= F.floor(F.col(f"{r}.size") * (100 - percent) / (100 + percent)) for r in "xy"]
    smaller = F.col("x.size") <= F.col("y.size")
    return (x.alias("x").join(y.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                              & (F.col("x.slot") == F.col("y.slot")) & F.expr("x.component <> y.component")
                              & F.when(smaller, early[0]).otherwise(early[1]) & _may_be_similar("x", "y", percent, first=True))
            .select(*_pair("x", "y")).distinct())


def linked_sets(rows: DataFrame, classes: DataFrame, words: int, percent: int, groups: DataFrame | None = None
                ) -> DataFrame:
    """``node`` (a set id) and ``component`` of every set that links lead to or from.

    ``rows`` holds texts (doc_id, text) and ``classes`` the sets to join, each
    with the ``first_doc`` that holds it. Given ``groups`` (node, component)
    count as linked; their sets are not compared among themselves again.
    """

    def texts_of(some: DataFrame) -> DataFrame:
        ids = some.select(F.col("first_doc").alias("doc_id")).distinct()
        return rows.join(sized_broadcast(ids, BROADCAST_LIMIT), "doc_id", "left_semi")

    leading = stored(leading_shingles(texts_of(classes), words, percent), "leading")
    if groups is None:
        groups = leading.select(F.col("set_id").alias("node"), F.col("set_id").alias("component")).limit(0)

    def link(groups: DataFrame, turn: int | None) -> tuple[DataFrame, bool]:
        """The groups after one more comparison, by stars or (without ``turn``) in full, and whether it found links."""
        placed = (leading.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("component", F.coalesce("component", "set_id")))
        pairs = stored(_all_pairs(placed, percent) if turn is None else _star_pairs(placed, turn, percent), "pairs")
        if pairs.isEmpty():
            return groups, False
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = stored(full_sets(texts_of(classes.join(ends, "set_id")), words), "sets")
        links = stored(confirmed(pairs, sets, percent), "links")
        if links.isEmpty():
            return groups, False
        return stored(joined_components(groups, links), "groups"), True

    for turn in range(STAR_ROUNDS):
        groups, found = link(groups, turn)
        if not found:
            break
    return link(groups, None)[0]


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS,
                      percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents are linked when their sets of ``words``-word n-grams overlap
    by at least ``percent`` of their union (A-Z count as a-z);
    ``component_id`` is the smallest id that links lead to, the row's own
    included. A text with fewer words has its whole sequence as its only
    n-gram. Null texts and texts without words have none and are linked with
    nothing. Rows with a null id are linked with nothing and have a null
    ``component_id``. Rows that repeat an id are all returned; other columns
    are ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(ngram_set_ids(rows, words), "ngram-sets")
    keyed = described.where("set_id is not null and doc_id is not null")
    classes = stored(keyed.groupBy("set_id").agg(F.min("doc_id").alias("first_doc")), "classes")

    groups = linked_sets(rows, classes, words, percent)
    member = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = member.join(smallest, "component").select("set_id", "component_id")
    return (described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        .alias("component_id")))
