"""Shards of documents ask buckets of keys questions, and get answers back.

A shard sends each bucket one row that holds all its entries for it, column by
column and byte plane by byte plane, so sorted keys and small numbers compress
well in the shuffle. The bucket answers with rows for the same shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MESSAGE = "bucket long, shard long, payload binary"


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _planes(column: np.ndarray) -> bytes:
    """A column's bytes plane by plane: sorted keys and small ids then compress well on the way."""
    return column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()


def messages(shard: int, keys: np.ndarray, buckets: int, *columns: np.ndarray) -> pa.Table:
    """One row per bucket with the columns' entries for it; ``keys`` must be sorted."""
    bucket = bucket_of(keys, buckets)
    edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else np.zeros(0, int)
    parts = [b"".join(_planes(c[a:b]) for c in columns) for a, b in zip(edges, [*edges[1:], len(keys)])]
    return pa.table({"bucket": pa.array(bucket[edges].astype(np.int64)),
                     "shard": pa.array(np.full(len(edges), shard, np.int64)),
                     "payload": pa.array(parts, pa.binary())})


def received(table: pa.Table, *types: type) -> tuple[np.ndarray, ...]:
    """The messages' columns, end to end, then the row each entry came with."""
    width = sum(np.dtype(t).itemsize for t in types)
    parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in types]
    sizes = []
    for payload in table["payload"]:
        data, at = payload.as_buffer(), 0
        n = len(data) // width
        for part, t in zip(parts, types):
            size = np.dtype(t).itemsize
            planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
            part.append(np.ascontiguousarray(planes.T).reshape(-1).view(t))
            at += n * size
        sizes.append(n)
    return *(np.concatenate(p) for p in parts), np.repeat(np.arange(len(sizes)), sizes)


def answers_to(table: pa.Table, row: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Send entries back to the shards of the rows they came with."""
    edges = np.searchsorted(row, np.arange(table.num_rows + 1))
    parts = [b"".join(_planes(c[a:b]) for c in columns) for a, b in zip(edges[:-1], edges[1:])]
    out = pa.table({"bucket": table["bucket"], "shard": table["shard"], "payload": pa.array(parts, pa.binary())})
    return out.filter(pa.array(np.diff(edges) > 0))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: (where each key is found or would be, whether it is there)."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys
