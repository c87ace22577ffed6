"""Near-duplicate documents through an LSH forest, confirmed on full shingle sets.

Every distinct shingle set gets 64 min-hashes. A tree of the forest sorts all
sets by its own order of those hashes; sets that agree on at least three
leading hashes and lie close together are candidates. Where many sets share
three hashes, the nearest in order are those that share the most, so dense
regions are searched deeper by themselves. Sorting is by range, so a group of
similar texts of any size is spread over tasks.

Each set also has a parity sketch: 512 bits, each telling whether an odd number
of its shingles fall on it. Two sketches never differ in more bits than their
sets differ in shingles, so a pair with too many differing bits is out for
certain, without reading the sets. Candidates that pass and whose other hashes
agree well enough are confirmed on the sets.
Inside a group of very similar texts each one is compared with the group's
first text only; texts that this leaves apart are compared with all their
candidates. A few trees run first with a short reach; then all trees look much
further, but only between sets that no links connect yet, so a large group
causes few links per text and a text at its edge still finds its partner.

A tree can't search regions larger than that reach whole. The sets in them are
joined exactly in the end (``ngram_join``), between components only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.components import connected_components, joined_components, stored
from loadatlas.llm.ngram_join import linked_sets
from loadatlas.llm.textblocks import mix, shingle_sets, text_blocks
from loadatlas.operators.joins import sized_broadcast

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

HASHES = 64
PREFIX = 3
TREES = HASHES // PREFIX
# The first trees link most of what belongs together; after them, all look only between components.
FIRST_TREES = 5
# How many following sets each set is compared with, first and then between components only.
FIRST_REACH, REACH = 24, 1024
# Agreeing hashes, of the 61 outside the prefix: sets that are 80 % alike have 49 on average and
# fewer than 34 four times in a million pairs; from 56 they are taken as one group for confirming.
MIN_AGREE, CLOSE_AGREE = 34, 56
SKETCH_WORDS = 8
BROADCAST_LIMIT = 32 << 20

_RNG = np.random.default_rng(7)
_SEEDS = _RNG.integers(1, 1 << 32, HASHES, dtype=np.uint32)
_FACTORS = _RNG.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)


def _min_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The ``HASHES`` min-hashes, 16 bits each, of the sets that start at ``first``."""
    out = np.empty((len(first), HASHES), np.uint16)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(HASHES):
        h = low ^ _SEEDS[i]
        h *= _FACTORS[i]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        out[:, i] = (np.minimum.reduceat(h, first) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _parity_sketch(mixed: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set that starts at ``first``, the parity of its shingles on each of 512 bits."""
    bit = np.uint64(1) << (mixed & np.uint64(63))
    word = (mixed >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), first)
                     for w in range(SKETCH_WORDS)], axis=1)


def text_key(text: Column) -> Column:
    """A hash that tells texts of rows with the same id apart."""
    return F.xxhash64(text)


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets, null for empty ones), ``hashes``, ``sketch``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1)):
                text, hashes = shingle_sets(block, n)
                size = np.bincount(text, minlength=len(block))
                some = size > 0
                first = (np.cumsum(size) - size)[some]
                set_id, signature = np.zeros(len(block), np.int64), np.zeros((len(block), HASHES), np.uint16)
                sketch = np.zeros((len(block), SKETCH_WORDS), np.uint64)
                if len(first):
                    mixed = mix(hashes)
                    total = np.add.reduceat(mixed, first) + size[some].astype(np.uint64)
                    sketch[some] = _parity_sketch(mixed, first)
                    set_id[some] = mix(total).view(np.int64)
                    signature[some] = _min_hashes(hashes, first)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(block)) for c in (0, 2)), pa.array(size, pa.int64()),
                     pa.array(set_id, mask=~some), pa.array([s.tobytes() for s in signature], pa.binary()),
                     pa.array([s.tobytes() for s in sketch], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "set_id", "hashes", "sketch"])

    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    return keyed.mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set_id long, hashes binary, sketch binary")


def _forest(sets: DataFrame, trees: range) -> DataFrame:
    """A row per set and tree: three hashes in full, then one byte of each of the others."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            joined = b"".join(batch.column(1).to_pylist())
            hashes = np.frombuffer(joined, np.uint16).reshape(-1, HASHES)
            for tree in trees:
                turned = np.roll(hashes, -PREFIX * tree, axis=1)
                head = turned[:, :PREFIX].astype(">u2").view(np.uint8)
                key = np.concatenate([head, (turned[:, PREFIX:] & 255).astype(np.uint8)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), tree, np.int32)), pa.array([k.tobytes() for k in key], pa.binary()),
                     *(batch.column(c) for c in kept)], ["tree", "key", *kept])

    kept = ["set_id", "component", "n_shingles", "sketch"]
    return (sets.select("set_id", "hashes", *kept[1:])
            .mapInArrow(plant, "tree int, key binary, set_id long, component long, n_shingles long, sketch binary"))


def _rows(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _neighbours(reach: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds candidate pairs of different components among sorted rows of a forest.

    The pairs have the columns a, b and close (whether they are very close).
    """
    head = PREFIX * 2

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(0).to_numpy(), _rows(batch.column(1), np.uint8, head + HASHES - PREFIX),
                   *(batch.column(c).to_numpy() for c in (2, 3, 4)), _rows(batch.column(5), np.uint64, SKETCH_WORDS)]
            old = len(held[0]) if held else 0
            held = [np.concatenate(both) for both in zip(held, new)] if held else new
            trees, keys, ids, parts, sizes, sketches = held
            same = (trees[1:] == trees[:-1]) & (keys[1:, :head] == keys[:-1, :head]).all(axis=1)
            region = np.concatenate([[0], np.cumsum(~same)])

            def alike(i: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
                """Those of ``i`` that may be similar to the row ``step`` further, and their agreeing hashes."""
                differing = np.bitwise_count(sketches[i] ^ sketches[i + step]).sum(axis=1, dtype=np.int64)
                i = i[differing * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[i + step])]
                agree = (keys[i, head:] == keys[i + step, head:]).sum(axis=1)
                return i[agree >= MIN_AGREE], agree[agree >= MIN_AGREE]

            # Very close neighbours form chains; inside a chain the links of the chain suffice.
            i, agree = alike(np.flatnonzero(same), 1)
            linked = np.zeros(len(ids), bool)
            linked[i[agree >= CLOSE_AGREE] + 1] = True
            chain = np.cumsum(~linked)
            found = [(i, 1, agree)]
            near = np.flatnonzero(same)
            for step in range(2, reach + 1):
                near = near[near + step < len(ids)]
                near = near[region[near] == region[near + step]]
                if not len(near):
                    break
                i = near[(near + step >= old) & (parts[near] != parts[near + step]) & (chain[near] != chain[near + step])]
                i, agree = alike(i, step)
                found.append((i, step, agree))
            for i, step, agree in found:
                new_pair = (parts[i] != parts[i + step]) & (i + step >= old)
                i, agree = i[new_pair], agree[new_pair]
                if len(i):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(ids[i], ids[i + step])), pa.array(np.maximum(ids[i], ids[i + step])),
                         pa.array(agree >= CLOSE_AGREE)], ["a", "b", "close"])
            held = [column[-reach:] for column in held]

    return search


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _full_sets(rows: DataFrame, classes: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets in ``ids``, read from one text each."""
    needed = classes.join(ids, "set_id").select("first_doc").distinct()

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                owner, hashes = shingle_sets(block, shingle_words)
                size = np.bincount(owner, minlength=len(block))
                size = size[size > 0]
                if not len(size):
                    continue
                first = np.cumsum(size) - size
                set_id = mix(np.add.reduceat(mix(hashes), first) + size.astype(np.uint64)).view(np.int64)
                offsets = pa.array(np.append(first, len(hashes)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_id), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))],
                    ["set_id", "shingles"])

    return stored(rows.join(sized_broadcast(needed, BROADCAST_LIMIT), F.col("doc_id") == F.col("first_doc"),
                            "left_semi")
                  .select("text").mapInArrow(read_sets, "set_id long, shingles array<long>"), "sets")


def _links(rows: DataFrame, classes: DataFrame, sets: DataFrame, trees: range, reach: int, shingle_words: int,
           percent: int) -> DataFrame:
    """Confirmed links (a, b) between sets that these trees bring together."""
    order = ["tree", "key"]
    pairs = stored(_forest(sets, trees).repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_neighbours(reach, percent), "a long, b long, close boolean")
                   .where("a <> b").groupBy("a", "b").agg(F.max("close").alias("close")), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    full = _full_sets(rows, classes, ends, shingle_words)

    groups = connected_components(pairs.where("close"))
    star = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    linked = stored(_confirmed(star, full, percent), "links")
    # Group of each set after that: its first set if confirmed, else itself.
    side = [linked.select(F.col("a").alias(c), F.col("b").alias(f"{c}_group")) for c in ("a", "b")]
    rest = (pairs.join(side[0], "a", "left").join(side[1], "b", "left")
            .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b"))
    return stored(linked.unionByName(_confirmed(rest, full, percent)), "links")


def _crowded(sets: DataFrame) -> DataFrame:
    """``set_id`` of the sets in regions of more than ``REACH`` sets that are not all linked yet."""
    heads = [F.xxhash64(F.lit(tree), F.substring("hashes", 2 * PREFIX * tree + 1, 2 * PREFIX)) for tree in range(TREES)]
    rows = sets.select("set_id", "component", F.explode(F.array(*heads)).alias("region"))
    regions = stored(rows.groupBy("region").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                                F.max("component").alias("high"))
                     .where((F.col("n") > REACH) & (F.col("low") < F.col("high"))).select("region"), "regions")
    return rows.join(sized_broadcast(regions, BROADCAST_LIMIT), "region", "left_semi").select("set_id").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_key`` of every row.

    Documents are linked when their shingle sets overlap by at least
    ``percent`` of their union; ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the rows that carry it. Null and empty
    texts and texts without words are linked with nothing. Rows with a null
    id stay on their own, with a null ``component_id``, and are kept. Rows
    that repeat an id are all returned. A pair exactly at 80 % is missed as a
    candidate a few times in a million, however many texts are like it.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(_describe(rows, shingle_words), "signatures")
    keyed = described.where("set_id is not null and doc_id is not null")
    classes = stored(keyed.groupBy("set_id").agg(F.min("doc_id").alias("first_doc")), "classes")
    one = keyed.join(classes.select("set_id", F.col("first_doc").alias("doc_id")), ["set_id", "doc_id"])
    reached = None
    sets = one.withColumn("component", F.col("set_id"))
    for trees, reach in ((range(FIRST_TREES), FIRST_REACH), (range(TREES), REACH)):
        links = _links(rows, classes, sets, trees, reach, shingle_words, percent)
        reached = stored(joined_components(reached, links), "components")
        sets = one.join(reached.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id"))
    crowded = stored(_crowded(sets), "crowded")
    if not crowded.isEmpty():
        reached = linked_sets(rows, classes.join(crowded, "set_id"), shingle_words, percent, reached)

    reached = reached.withColumnRenamed("node", "set_id")
    member = classes.join(reached, "set_id", "left").select(
        "set_id", "first_doc", F.coalesce("component", "set_id").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = member.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (described.select("doc_id", "text_key", "n_shingles", "set_id").join(found, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"), "text_key"))
