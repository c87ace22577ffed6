"""Token-id files: fixed-size id blocks split into byte planes, each compressed on its own.

The high bytes of token ids hardly vary, so storing all first bytes of a
block together, then all second bytes and so on, compresses far better than
the ids in sequence. A file holds segments; a segment holds whole documents,
the compressed planes of its id blocks, and the index needed to find any
block, plane or document without reading the others. Segments are rows of a
Parquet folder, so Spark's commit protocol covers lost tasks and any store
that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadatlas.llm.token_ids import WordEncoder, encoded_slices

BLOCK_IDS = 1 << 16
PLANES = 4
LEVEL = 1

SEGMENT_SCHEMA = ("file long, segment long, first_id long, n_ids long, doc_ids array<long>, "
                  "doc_tokens array<long>, plane_bytes array<int>, planes binary")


def compress_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Sizes of the compressed planes (block by block) and the planes themselves."""
    packer, parts = zstandard.ZstdCompressor(level=LEVEL), []
    for at in range(0, len(ids), block_ids):
        octets = ids[at: at + block_ids].astype("<u4", copy=False).view(np.uint8).reshape(-1, PLANES)
        parts += [packer.compress(np.ascontiguousarray(octets[:, p])) for p in range(PLANES)]
    return [len(p) for p in parts], b"".join(parts)


def restore_ids(plane_bytes: list[int], planes: bytes, n_ids: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids that ``compress_ids`` was given."""
    unpacker, view, at = zstandard.ZstdDecompressor(), memoryview(planes), 0
    octets = np.empty((n_ids, PLANES), np.uint8)
    for i, size in enumerate(plane_bytes):
        first = i // PLANES * block_ids
        octets[first: first + block_ids, i % PLANES] = np.frombuffer(
            unpacker.decompress(view[at: at + size]), np.uint8)
        at += size
    return octets.reshape(-1).view("<u4")


def write_id_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id",
                   text: str = "text") -> None:
    """Encode every text and write its ids in ascending ``doc_id`` order.

    Null keys come first; rows that share a key follow each other, ordered by
    a hash of their text. Null and empty texts are one end id. An empty table
    leaves an empty folder of files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment, first = WordEncoder(tokenizer), 0, 0
        for batch in batches:
            keys = batch.column(0)
            for row, ids, offsets in encoded_slices(encoder, batch.column(1)):
                sizes, planes = compress_ids(ids)
                values = [TaskContext.get().partitionId(), segment, first, len(ids),
                          keys.slice(row, len(offsets) - 1).to_pylist(), np.diff(offsets), sizes, planes]
                types = [*[pa.int64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int64()),
                         pa.list_(pa.int32()), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, types)],
                    [part.split()[0] for part in SEGMENT_SCHEMA.split(", ")])
                segment, first = segment + 1, first + len(ids)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document from the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``with_ids`` adds
    the ids themselves as little-endian 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per file; files are numbered in document order.
    order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = (segments.groupBy("file").agg(F.sum("n_ids").alias("ids"))
              .select("file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before")))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = restore_ids(row["plane_bytes"].as_py(), row["planes"].as_buffer(), row["n_ids"].as_py())
                tokens = row["doc_tokens"].values.to_numpy()
                ends = np.cumsum(tokens)
                spans = [ids[a:b] for a, b in zip((ends - tokens).tolist(), ends.tolist())]
                columns = [row["doc_ids"].values, pa.array(ends - tokens + row["start"].as_py()),
                           pa.array(tokens), pa.array([zlib.crc32(s) for s in spans], pa.int64())]
                if with_ids:
                    columns.append(pa.array([s.tobytes() for s in spans], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, [p.split()[0] for p in schema.split(", ")])

    return (segments.join(before, "file")
            .select((F.col("before") + F.col("first_id")).alias("start"), "n_ids", "doc_ids",
                    "doc_tokens", "plane_bytes", "planes")
            .mapInArrow(decode, schema))
