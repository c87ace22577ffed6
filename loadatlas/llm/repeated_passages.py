"""Remove passages that already occur in a document with a smaller id.

A byte goes if it lies in a string of 50 bytes that also starts in such a
document. Documents are dealt to shards of bounded size, and a 50-byte window
is looked up across shards only where that can matter:

1. Every window has an anchor: the 24-byte string in it with the smallest
   hash. Equal windows have equal anchors, so windows whose anchor occurs in
   one document only are done.
2. An anchor whose surroundings are the same wherever it occurs (the inside
   of a copied passage) is settled by the smallest document that holds it.
3. The other windows lie at the edges of passages. Each shard sorts them with
   a suffix array, finds equal ones by their common prefixes, and shards merge
   their sorted windows by binary search.

Shards exchange one entry per distinct string, so a passage held by a third
of all documents costs each shard one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.components import stored
from loadatlas.llm.exchange import MESSAGE, answers_to, bucket_of, find, messages, received
from loadatlas.llm.textblocks import TextBlock, mix, powers, span_hash, text_blocks

LENGTH = 50
ANCHOR = 24
SHARD_BYTES = 8 << 20
# Entries of this many shards meet in one merging task on average.
SHARDS_PER_BUCKET = 4

_NONE = np.zeros(0, np.uint64)


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` sorted by the suffixes that begin there, compared over at least ``depth`` bytes.

    Larsson-Sadakane refinement: suffixes are first ranked by eight bytes;
    then groups that are still tied are ranked by the group of the suffix that
    follows their known part, which doubles the compared length each time.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    word = np.zeros(n, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i: n + i]
    order = np.argsort(word)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1

    def regroup(members: np.ndarray, new: np.ndarray, at: np.ndarray) -> None:
        """Give each suffix the place of its group's first member."""
        rank[members] = np.maximum.accumulate(np.where(new, at, 0))

    new = np.ones(n, bool)
    new[1:] = word[order[1:]] != word[order[:-1]]
    regroup(order, new, np.arange(n))
    done = 8
    while done < depth:
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        members = order[at]
        after = rank[np.minimum(members + done, n)]
        place = np.lexsort((after, rank[members]))
        members, after, group = members[place], after[place], rank[members[place]]
        order[at] = members
        fresh = np.ones(len(at), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        regroup(members, fresh, at)
        new[at] = fresh
        done *= 2
    wanted = np.zeros(n, bool)
    wanted[starts] = True
    return order[wanted[order]]


def common_prefix_reaches(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order`` after the first: does it share ``length`` bytes with the one before?"""
    same = np.ones(max(len(order) - 1, 0), bool)
    for i in range(length):
        left = np.flatnonzero(same)
        if not len(left):
            break
        same[left] = text[order[left] + i] == text[order[left + 1] + i]
    return same


class _Anchors:
    """Runs of a block's windows that share an anchor occurrence: key, first and last window, text."""

    def __init__(self, block: TextBlock):
        self.block, self.prefix = block, block.prefix()
        n, width = len(block.data), LENGTH - ANCHOR + 1
        if n < LENGTH:
            self.key, self.first, self.last, self.doc = _NONE, *[np.zeros(0, np.int64)] * 3
            return
        sums = (self.prefix[ANCHOR:] - self.prefix[:-ANCHOR]) * powers(n)[1][: n - ANCHOR + 1]
        # The low six bits say where the anchor lies, so the minimum carries its position along.
        place = np.arange(len(sums), dtype=np.uint64) & np.uint64(63)
        least, span = (mix(sums) & ~np.uint64(63)) | place, 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        start = np.arange(len(least))
        offset = (least - start.astype(np.uint64)) & np.uint64(63)
        anchor = start + offset.astype(np.int64)
        # Windows must end within their text.
        valid = _mark(block.starts[:-1], np.maximum(block.starts[1:] - LENGTH + 1, block.starts[:-1]), n)[: len(least)]
        change = np.ones(len(least), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
        begins = np.flatnonzero(change & valid)
        ends = np.ones(len(least), bool)
        ends[:-1] = change[1:] | ~valid[1:]
        self.first, self.last = begins, np.flatnonzero(ends & valid)
        self.key = mix(least[begins] >> np.uint64(6))
        self.doc = block.owner(begins)
        self.offset = offset[begins]

    def surroundings(self) -> np.ndarray:
        """Hash of everything that the windows of a run cover."""
        if not len(self.key):
            return _NONE
        return mix(span_hash(self.prefix, self.first, self.last + LENGTH) + self.offset)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted order, whether each sorted entry starts a new group) for equal keys, first key first."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, new


def _smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the smallest and the largest document of each."""
    order, new = _groups(keys)
    first = np.flatnonzero(new)
    if not len(first):
        return keys[:0], docs[:0], docs[:0]
    return (keys[order][first], np.minimum.reduceat(docs[order], first), np.maximum.reduceat(docs[order], first))


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low half of a key: enough to tell which anchors may occur elsewhere."""
    return (bucket_of(keys, buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _runs(table: pa.Table) -> Iterator[tuple[np.ndarray, TextBlock, _Anchors]]:
    """Document ids, texts and anchors of a shard, a few megabytes at a time."""
    ids = table["doc_id"].to_numpy()
    for row, block in text_blocks(table["text"]):
        yield ids[row: row + len(block)], block, _Anchors(block)


def _shared_anchors(keys: np.ndarray, docs: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Sorted short keys of anchors that occur in more than one document, here or elsewhere."""
    elsewhere, row = received(answers, np.uint32)
    bucket = answers["bucket"].to_numpy().astype(np.uint64)
    here, least, most = _smallest(keys, docs)
    return np.union1d((bucket[row] << np.uint64(32)) | elsewhere, here[least != most])


def _settled(answers: pa.Table, id_type: type) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and the smallest document of each, or ``_OPEN`` where windows must be compared."""
    keys, docs, _ = received(answers, np.uint64, id_type)
    order = np.argsort(keys)
    docs = docs[order].astype(np.int64)
    return keys[order], np.where(docs == np.iinfo(id_type).min, _OPEN, docs)


_OPEN = np.iinfo(np.int64).min


def _mark(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which positions lie in one of the spans [begin, end)."""
    change = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             shard_bytes: int = SHARD_BYTES, with_text: bool = False,
                             carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: what is left of it once earlier documents' passages are gone.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` (of the remaining bytes), and ``kept_text``
    if ``with_text`` (bytes left over from a cut character are dropped there).
    Input columns named in ``carry`` are passed through after those.
    Null texts count as empty. Rows with a null id neither lose nor cause
    anything. Rows that share an id don't affect each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       *[F.col(c).alias(f"carried {i}") for i, c in enumerate(carry)])
    carried = rows.columns[2:]
    total, largest = rows.agg(F.sum(F.octet_length("text")), F.max(F.abs("doc_id"))).first()
    total = total or 0
    id_type = np.int32 if (largest or 0) < (1 << 31) - 1 else np.int64  # ids are most of what shards exchange
    shards = max(1, -(-total // shard_bytes))
    buckets = max(1, -(-shards // SHARDS_PER_BUCKET))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
    numbered = dealt.where("doc_id is not null").select("doc_id", "text", "shard")

    def offer_anchors(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([_NONE, *(np.unique(a.key) for _, _, a in _runs(table))]))
        return messages(table["shard"][0].as_py(), keys, buckets, keys.astype(np.uint32))

    def meet_anchors(table: pa.Table) -> pa.Table:
        keys, row = received(table, np.uint32)
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        found = find(twice, keys)[1]
        return answers_to(table, row[found], keys[found])

    def offer_surroundings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return messages(0, _NONE, buckets)
        keys, around, doc = (np.concatenate(p) for p in zip(
            *((a.key, a.surroundings(), ids[a.doc]) for ids, _, a in _runs(table))))
        short = _short(keys, buckets)
        keep = find(_shared_anchors(short, doc, answers), short)[1]
        keys, around, doc = keys[keep], around[keep], doc[keep]
        order, new = _groups(keys, around)
        first = np.flatnonzero(new)
        least = np.minimum.reduceat(doc[order], first) if len(first) else doc
        return messages(key[0].as_py(), keys[order][first], buckets, keys[order][first], around[order][first],
                         least.astype(id_type))

    def meet_surroundings(table: pa.Table) -> pa.Table:
        keys, around, doc, row = received(table, np.uint64, np.uint64, id_type)
        distinct, least, _ = _smallest(keys, doc)
        order, new = _groups(keys, around)
        variants = np.bincount(find(distinct, keys[order][new])[0], minlength=len(distinct))
        at = find(distinct, keys)[0]
        verdict = np.where(variants > 1, np.iinfo(id_type).min, least)[at].astype(id_type)
        once = np.ones(len(keys), bool)  # a shard's entries are sorted by key
        once[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
        return answers_to(table, row[once], keys[once], verdict[once])

    def offer_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return messages(0, _NONE, buckets)
        known, verdict = _settled(answers, id_type)
        hashes, doc = [_NONE], [np.zeros(0, np.int64)]
        for ids, block, anchors in _runs(table):
            at, found = find(known, anchors.key)
            keep = found & (verdict[at] == _OPEN) if len(known) else found
            if not keep.any():
                continue
            first, last = anchors.first[keep], anchors.last[keep]
            covered = _mark(first, last + LENGTH, len(block.data))
            place = np.cumsum(covered) - 1  # position in the text that is sorted
            windows = np.flatnonzero(_mark(first, last + 1, len(block.data)))
            edges = block.data[covered]
            order = suffix_order(edges, place[windows], LENGTH)
            same = common_prefix_reaches(edges, order, LENGTH)
            begins = np.flatnonzero(np.append(True, ~same))
            source = np.flatnonzero(covered)[order]
            owner = ids[np.searchsorted(block.starts, source, side="right") - 1]
            hashes.append(span_hash(anchors.prefix, source[begins], source[begins] + LENGTH))
            doc.append(np.minimum.reduceat(owner, begins))
        keys, least, _ = _smallest(np.concatenate(hashes), np.concatenate(doc))
        return messages(key[0].as_py(), keys, buckets, keys, least.astype(id_type))

    def meet_windows(table: pa.Table) -> pa.Table:
        keys, doc, row = received(table, np.uint64, id_type)
        distinct, least, _ = _smallest(keys, doc)
        overall = least[find(distinct, keys)[0]]
        lower = overall < doc  # a shard knows its own smallest document
        return answers_to(table, row[lower], keys[lower], overall[lower])

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        kind = answers["bucket"].to_numpy() < 0
        known, verdict = _settled(answers.filter(pa.array(~kind)), id_type)
        windows, smallest = _settled(answers.filter(pa.array(kind)), id_type)
        found_here: list[tuple[np.ndarray, np.ndarray]] = []
        results: list[tuple] = []
        edges = []
        for ids, block, anchors in _runs(table):
            at, found = find(known, anchors.key)
            verdicts = np.where(found, verdict[at], np.iinfo(np.int64).max) if len(known) else np.full(
                len(anchors.key), np.iinfo(np.int64).max)
            settled = (verdicts != _OPEN) & (verdicts < ids[anchors.doc])
            spans = [(anchors.first[settled], anchors.last[settled] + LENGTH)]
            is_open = verdicts == _OPEN
            start = np.flatnonzero(_mark(anchors.first[is_open], anchors.last[is_open] + 1, len(block.data)))
            hashes = span_hash(anchors.prefix, start, start + LENGTH) if len(start) else _NONE
            owner = ids[np.searchsorted(block.starts, start, side="right") - 1] if len(start) else start
            found_here.append(_smallest(hashes, owner)[:2])
            edges.append((start, hashes, owner))
            results.append((ids, block, spans))
        local, least, _ = _smallest(np.concatenate([_NONE, *(h for h, _ in found_here)]),
                                    np.concatenate([np.zeros(0, np.int64), *(d for _, d in found_here)]))
        columns: list[list] = [[], [], [], [], [], []]
        for (ids, block, spans), (start, hashes, owner) in zip(results, edges):
            if len(start):
                overall = least[find(local, hashes)[0]]
                at, found = find(windows, hashes)
                if len(windows):
                    overall = np.where(found, np.minimum(overall, smallest[at]), overall)
                gone = start[overall < owner]
                spans.append((gone, gone + LENGTH))
            removed = _mark(np.concatenate([a for a, _ in spans]), np.concatenate([b for _, b in spans]),
                            len(block.data))
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            begins[block.starts[:-1][block.starts[:-1] < len(removed)]] |= removed[
                block.starts[:-1][block.starts[:-1] < len(removed)]]
            columns[0] += ids.tolist()
            columns[1] += np.diff(block.starts).tolist()
            columns[2] += block.sums(removed).tolist()
            columns[3] += block.sums(begins).tolist()
            for a, b in zip(block.starts[:-1], block.starts[1:]):
                left = block.data[a:b][~removed[a:b]].tobytes()
                columns[4].append(hashlib.sha256(left).hexdigest())
                if with_text:
                    columns[5].append(left.decode("utf-8", "ignore"))
        types = [pa.int64()] * 4 + [pa.string()] * 2
        out = {n: pa.array(c, t) for n, c, t in zip(names, columns, types)}
        return pa.table(out | {c: table[c] for c in carried})

    def withanswers_to(step: Callable, answers: DataFrame, schema: str, docs: DataFrame) -> DataFrame:
        return docs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(step, schema)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept_text"] * with_text]
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (
        ", kept_text string" * with_text) + "".join(
        f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in carried)
    anchors = (numbered.groupBy("shard").applyInArrow(offer_anchors, MESSAGE)
               .groupBy("bucket").applyInArrow(meet_anchors, MESSAGE))
    verdicts = stored(withanswers_to(offer_surroundings, anchors, MESSAGE, numbered)
                     .groupBy("bucket").applyInArrow(meet_surroundings, MESSAGE), "anchors")
    windows = (withanswers_to(offer_windows, verdicts, MESSAGE, numbered).groupBy("bucket")
               .applyInArrow(meet_windows, MESSAGE).withColumn("bucket", F.lit(-1).cast("long")))
    found = withanswers_to(finish, verdicts.unionByName(windows), result, dealt.where("doc_id is not null"))
    plain = rows.where("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"),
        *[F.col("text").alias("kept_text")] * with_text, *carried)
    return found.unionByName(plain).select(*names, *[F.col(f"`{c}`").alias(n) for c, n in zip(carried, carry)])

