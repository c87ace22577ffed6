"""GeoParquet: boundary files that say in their footers which geometries they hold and where.

Spark's Parquet reader takes such files as they are. It can't write the ``geo``
footer, so tasks write their own files here, which one rename then publishes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadatlas.functions.geometry import geometry_kind
from loadatlas.schema import WGS84

# Footers read at the same time.
FOOTER_READERS = 16


def srid_of_label(geo: str | None, column: str, path: str) -> int | None:
    """EPSG code that one file's ``geo`` entry gives ``column``; None without an entry.

    An entry without a system means longitude and latitude on WGS84 (4326). A
    system that isn't an EPSG one, or is given as unknown, is an error.
    """
    entry = json.loads(geo).get("columns", {}).get(column) if geo else None
    if entry is None:
        return None
    if "crs" not in entry:
        return WGS84
    ident = (entry["crs"] or {}).get("id", {})
    if ident.get("authority") == "EPSG":
        return int(ident["code"])
    if ident.get("authority") == "OGC" and ident.get("code") == "CRS84":
        return WGS84
    raise ValueError(f"{path} is in an unsupported coordinate system: {ident or 'unknown'}")


def stored_srid(spark: SparkSession, path: str, column: str = "geometry") -> int | None:
    """EPSG code of ``column`` in a Parquet file or folder; None if no file names one.

    Every file's footer is read through Spark's own file system, so cluster paths
    work too. Files that name different systems are an error.
    """
    hadoop = spark._jvm.org.apache.hadoop
    parquet = spark._jvm.org.apache.parquet.hadoop
    conf = spark._jsc.hadoopConfiguration()

    def label(file: str) -> int | None:
        source = parquet.util.HadoopInputFile.fromPath(hadoop.fs.Path(spark._jvm.java.net.URI(file)), conf)
        reader = parquet.ParquetFileReader.open(source)
        try:
            geo = reader.getFileMetaData().getKeyValueMetaData().get("geo")
        finally:
            reader.close()
        return srid_of_label(geo, column, file)

    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        found = set(pool.map(label, spark.read.parquet(path).inputFiles())) - {None}
    if len(found) > 1:
        raise ValueError(f"{path} mixes coordinate systems: EPSG {', '.join(map(str, sorted(found)))}")
    return found.pop() if found else None


def _write_file(folder: str, batches: Iterator[pa.RecordBatch], schema: pa.Schema | None,
                column: str) -> str | None:
    """Write ``batches`` as one file with its ``geo`` entry; None if there is nothing to write."""
    writer, kinds = None, set()
    system, root = pafs.FileSystem.from_uri(folder)
    name = f"part-{uuid.uuid4().hex}.parquet"  # a repeated task never meets its first try's file
    if schema is not None:
        writer = pq.ParquetWriter(f"{root}/{name}", schema, filesystem=system)
    for batch in batches:
        if batch.num_rows:
            writer = writer or pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=system)
            writer.write_batch(batch)
            kinds |= {geometry_kind(g) for g in batch.column(column).to_pylist() if g is not None}
    if writer is None:
        return None
    # Without "crs", the format means WGS84 with longitude first.
    writer.add_key_value_metadata({"geo": json.dumps({
        "version": "1.1.0", "primary_column": column,
        "columns": {column: {"encoding": "WKB", "geometry_types": sorted(kinds)}}})})
    writer.close()
    return name


def write_geoparquet(df: DataFrame, path: str, column: str = "geometry") -> None:
    """Write ``df``, whose WKB ``column`` is in WGS84, as a GeoParquet folder.

    Files are written beside ``path`` and published together by a rename, so a run
    that stops early leaves an earlier output as it was. That output is kept, under
    the same name with ``.replaced-`` and an identifier, for its owner to remove.
    Without rows the folder holds one empty file. Tasks write through Arrow's file
    systems: local or mounted folders, HDFS, S3 and Google Cloud Storage.
    """
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    run = uuid.uuid4().hex[:12]
    target = hadoop_path(path.rstrip("/"))
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    target = fs.makeQualified(target)
    base = re.sub("^file:/+", "file:///", target.toUri().toString())  # Arrow wants three slashes
    folder = f"{base}.writing-{run}"
    staging = hadoop_path(folder)
    fs.mkdirs(staging)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = _write_file(folder, batches, None, column)
        yield pa.RecordBatch.from_pydict({"name": pa.array([name] if name else [], pa.string())})

    written = {row.name for row in df.mapInArrow(write, "name string").collect()}
    if not written:
        schema = df.limit(0).toArrow().schema

        def write_empty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                name = _write_file(folder, iter(()), schema, column)
                yield pa.RecordBatch.from_pydict({"name": [name]})

        written = {row.name for row in spark.range(1).coalesce(1).mapInArrow(write_empty, "name string").collect()}
    for status in fs.listStatus(staging):  # files of tasks that were repeated
        if status.getPath().getName() not in written:
            fs.delete(status.getPath(), False)
    if fs.exists(target) and not fs.rename(target, hadoop_path(f"{base}.replaced-{run}")):
        raise OSError(f"cannot replace {path}")
    if not fs.rename(staging, target):
        raise OSError(f"cannot publish {path}; its files are in {folder}")
