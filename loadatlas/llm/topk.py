"""Exact top-k search by inner product over norm buckets.

Vectors are sorted by length into buckets. For every query a first bucket
gives a score that its k best answers must reach. In each bucket that score,
divided by the lengths of the query and of the longest vector, is the cosine
a candidate needs. Above 1 the bucket is skipped. A high cosine confines the
query's largest coordinate to a narrow range, so only vectors within it are
looked at; otherwise the vectors long enough are taken. Products of what
remains are computed exactly. Pruning never drops an answer.

Queries and candidates meet in blocks: a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.session import scratch_path

K = 20
BUCKET_ROWS = 16_384
QUERY_ROWS = 16_384
# Coordinate pruning is worth its look-ups when it leaves at most this share of a bucket.
COORDINATE_SHARE = 0.02

_BLOCK_SCHEMA = "block long, ids binary, vectors binary, width int"


def integer_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    scale: int = 64, carry: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``v`` = floor(scale * x) and the columns in ``carry``; vectors that are null or
    hold null or non-finite numbers, and rows without an id, are left out."""
    wide = F.col(embedding).cast("array<double>")
    broken = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull())
            .where(~F.coalesce(broken, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("vec_id"),
                    F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("v"), *carry))


def _in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack the rows of each partition, in order, into blocks of at most ``size`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            lists = batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            matrix = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
            # Vectors of unequal length count as filled up with zeros.
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
            held.append((batch.column(0).to_numpy(), matrix))
            if sum(len(i) for i, _ in held) >= size:
                yield from flush(held, block)
                block, held = block + (1 << 16), []
        yield from flush(held, block)

    def flush(held, block):
        if not held:
            return
        width = max(m.shape[1] for _, m in held)
        ids = np.concatenate([i for i, _ in held])
        matrix = np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, m in held])
        for n, at in enumerate(range(0, len(ids), size)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block + n]), pa.array([ids[at: at + size].tobytes()], pa.binary()),
                 pa.array([matrix[at: at + size].tobytes()], pa.binary()), pa.array([width], pa.int32())],
                ["block", "ids", "vectors", "width"])

    return vectors.select("vec_id", "v").mapInArrow(pack, _BLOCK_SCHEMA)


def _unpack(table: pa.Table, i: int, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    width = table[prefix + "width"][i].as_py()
    ids = np.frombuffer(table[prefix + "ids"][i].as_buffer(), np.int64)
    return ids, np.frombuffer(table[prefix + "vectors"][i].as_buffer(), np.int64).reshape(len(ids), width)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every product sum of the two blocks exactly."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _coordinate_range(share: float, cosine: float) -> tuple[float, float]:
    """Where a unit vector's coordinate can lie if its cosine to a unit query is at least ``cosine``.

    ``share`` is the query's own coordinate. The angles to the coordinate's
    axis differ by at most the angle between the vectors.
    """
    axis, apart = np.arccos(np.clip(share, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(min(axis + apart, np.pi)) - 1e-9, np.cos(max(axis - apart, 0.0)) + 1e-9


def best_in_bucket(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                   floor: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query row, candidate ids, scores): every candidate that can be among the query's ``k`` best.

    ``floor`` is a score that each query's ``k`` best are known to reach.
    """
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    norm = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    longest = length[0] if len(length) else 0.0
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(norm * longest > 0, floor / (norm * longest), -1) * (1 - 1e-9) - 1e-12
    cosine = np.where(np.isfinite(cosine), cosine, -1)
    active = np.flatnonzero(cosine <= 1)  # the others' floor is out of this bucket's reach

    focus = np.abs(queries).argmax(axis=1) if width else np.zeros(len(queries), int)
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    together = []
    kind = exact_type(queries, vectors)
    typed = vectors.astype(kind)
    for q in active:
        t = cosine[q]
        if t <= 0.5 or not width:
            together.append(q)
            continue
        f = int(focus[q])
        if f not in by_coordinate:
            rank = np.argsort(unit[:, f])
            by_coordinate[f] = rank, unit[rank, f]
        low, high = _coordinate_range(queries[q, f] / norm[q], t)
        rank, values = by_coordinate[f]
        a, b = np.searchsorted(values, [low, high])
        if b - a > COORDINATE_SHARE * len(ids):
            together.append(q)
            continue
        rows = rank[a:b]
        scores = (typed[rows] @ queries[q].astype(kind)).astype(np.int64)
        yield from _best(q, query_ids[q], ids[rows], scores, floor[q], k)

    together = np.array(together, np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(norm > 0, floor / norm, -1) * (1 - 1e-9) - 1e-9
    for at in range(0, len(together), 256):
        part = together[at: at + 256]
        # Length pruning: vectors are sorted by length, so the long enough ones come first.
        n = int(np.searchsorted(-length, -max(needed[part].min(), 0), side="right"))
        scores = queries[part].astype(kind) @ typed[:n].T
        for q, row in zip(part, scores):
            yield from _best(q, query_ids[q], ids[:n], row, floor[q], k)


def _best(q: int, own: int, ids: np.ndarray, scores: np.ndarray, floor: float, k: int
          ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ``k`` highest scores of distinct ids other than the query's own, ties to smaller ids."""
    keep = np.flatnonzero(scores >= floor)
    if len(keep) > 4 * k + 64:
        cut = np.partition(scores[keep], len(keep) - 2 * k - 1)[len(keep) - 2 * k - 1]
        if len(np.unique(ids[keep][(scores[keep] >= cut) & (ids[keep] != own)])) >= k:
            keep = keep[scores[keep] >= cut]
    keep = keep[ids[keep] != own]
    keep = keep[np.lexsort((ids[keep], -scores[keep].astype(np.float64)))]
    _, first = np.unique(ids[keep], return_index=True)
    keep = keep[np.sort(first)][:k]
    if len(keep):
        yield q, ids[keep], scores[keep].astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K, bucket_rows: int = BUCKET_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best candidates.

    Both inputs have the columns ``vec_id`` and ``v`` (array<long>). Ties go
    to the smaller id; fewer than ``k`` candidates are all returned. A query
    never finds its own id; rows that repeat an id count once, with their
    highest score. Vectors of unequal length are compared as if filled with zeros.
    """
    spark = candidates.sparkSession
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    by_length = candidates.withColumn("n", length).repartitionByRange(F.desc("n"), F.xxhash64("vec_id"))
    path = scratch_path(spark, "norm-buckets")
    _in_blocks(by_length.sortWithinPartitions(F.desc("n")), bucket_rows).write.parquet(f"{path}/buckets")
    _in_blocks(queries.repartition(F.xxhash64("vec_id")), query_rows).write.parquet(f"{path}/queries")
    buckets = spark.read.parquet(f"{path}/buckets")
    blocks = spark.read.parquet(f"{path}/queries").select(*[F.col(c).alias(f"q_{c}") for c in buckets.columns])
    numbers = sorted(r.block for r in buckets.select("block").collect())  # one number per 16,384 vectors
    blocks_q = sorted(r.q_block for r in blocks.select("q_block").collect())
    result = "query_id long, vec_id long, score long"
    if not numbers or not blocks_q:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def floors(key, left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, vectors = _unpack(left, 0, "q_")
        floor = np.full(len(query_ids), -np.inf)
        for i in range(right.num_rows):
            for q, _, scores in best_in_bucket(query_ids, vectors, *_unpack(right, i, ""), floor, k):
                if len(scores) == k:
                    floor[q] = scores[-1]
        return left.append_column("q_floor", pa.array([floor.tobytes()], pa.binary()))

    def search(key, left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, vectors = _unpack(left, 0, "q_")
        floor = np.frombuffer(left["q_floor"][0].as_buffer(), np.float64)
        found = list(best_in_bucket(query_ids, vectors, *_unpack(right, 0, ""), floor, k))
        none = [np.zeros(0, np.int64)]
        return pa.table({
            "query_id": np.concatenate([np.full(len(i), query_ids[q]) for q, i, _ in found] or none),
            "vec_id": np.concatenate([i for _, i, _ in found] or none),
            "score": np.concatenate([s for _, _, s in found] or none)})

    def paired(side: DataFrame, column: str, others: list[int], name: str) -> DataFrame:
        return side.withColumn(name, F.explode(F.array(*[F.lit(n).cast("long") for n in others])))

    key = ["q_block", "block"]
    first = paired(buckets.where(F.col("block") == numbers[0]), "block", blocks_q, "q_block")
    with_floor = (blocks.groupBy("q_block").cogroup(first.groupBy("q_block"))
                  .applyInArrow(floors, blocks.schema.simpleString()[7:-1].replace(":", " ") + ", q_floor binary"))
    found = (paired(with_floor, "q_block", numbers, "block").groupBy(*key)
             .cogroup(paired(buckets, "block", blocks_q, "q_block").groupBy(*key))
             .applyInArrow(search, result))
    # At most k rows per query and bucket reach this point.
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("vec_id").alias("v"))))
    return (best.groupBy("query_id").agg(F.slice(ordered, 1, k).alias("found"))
            .select("query_id", F.posexplode("found").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.v").alias("vec_id"),
                    (-F.col("hit.s")).alias("score")))
