"""The modelled load curves as the roll-up sees them.

Load curves are delivered as Parquet files in run folders under a load-curve
root: ``evolved_*`` folders hold the current model runs, other folders (for
example ``baseline_v2``) hold stale copies, and files one level deeper (for
example ``evolved_v4/archive``) are archived copies. Only files directly
inside an ``evolved_*`` folder are load rows.

Two forms are supported:

* the folder layout itself (``scan_load_curve_folders``), read with the glob
  ``evolved_*/*.parquet`` so that Spark lists and reads only matching files;
* a consolidated table with ``source_file`` (``folder/name.parquet``) and
  ``file_modified_at`` columns (``evolved_load_rows``), filtered by the same
  rule. The ``startswith`` part reaches the Parquet reader as a pushed filter.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadatlas.schema import HOURS, LOAD_REQUIRED, NUMBERED_HOURS
from loadatlas.sources.tables import read_table, require_columns

EVOLVED_GLOB = "evolved_*/*.parquet"
# Footers of delivered files that are read at the same time.
FOOTER_READERS = 16
# A delivered file directly inside an evolved_* run folder: one slash only.
EVOLVED_FILE_PATTERN = r"^evolved_[^/]*/[^/]*\.parquet\z"


def is_evolved_file(source_file: Column) -> Column:
    """True for ``folder/name.parquet`` paths with folder ``evolved_*``."""
    return source_file.startswith("evolved_") & source_file.rlike(EVOLVED_FILE_PATTERN)


def evolved_load_rows(load_table: DataFrame) -> DataFrame:
    """Rows of a consolidated load table that came from evolved run files."""
    require_columns(load_table, LOAD_REQUIRED + ["source_file"], "load curves")
    return load_table.where(is_evolved_file(F.col("source_file")))


def read_evolved_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evolved load rows of the ``load_curves`` table in ``tables_dir``."""
    return evolved_load_rows(read_table(spark, tables_dir, "load_curves"))


def _named_hours(columns: list[str]) -> dict[str, str]:
    """Renames hours delivered as ``0`` ... ``23`` to ``h00`` ... ``h23``."""
    return {n: h for n, h in zip(NUMBERED_HOURS, HOURS) if n in columns and h not in columns}


def delivered_layouts(spark: SparkSession, load_root: str) -> list[tuple[StructType, list[str]]]:
    """The files matching ``evolved_*/*.parquet``, grouped by the columns they hold.

    Every file's footer is read, by Spark and several at a time, so any path
    that Spark can open will do. A file without a required column is an error,
    even if other files have that column.
    """
    found = spark.read.format("binaryFile").load(f"{load_root.rstrip('/')}/{EVOLVED_GLOB}").select("path")
    paths = sorted(row.path for row in found.collect())
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    layouts: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, schemas):
        renamed = _named_hours(schema.names)
        missing = set(LOAD_REQUIRED) - {renamed.get(n, n) for n in schema.names}
        if missing:
            raise ValueError(f"{path} lacks required column(s): {', '.join(sorted(missing))}")
        layouts.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(layouts.values())


def scan_load_curve_folders(spark: SparkSession, load_root: str) -> DataFrame:
    """Read ``<load_root>/evolved_*/*.parquet`` as one table.

    Adds ``source_file`` (path relative to ``load_root``, ``folder/name``) and
    ``file_modified_at`` from the file metadata, so the result has the same
    shape as the consolidated table. Hour columns named ``0`` to ``23`` become
    ``h00`` to ``h23``; files of both kinds may be mixed. Columns that only some
    files have are null in the others. Fails when no file matches or any file
    lacks a required column.
    """
    parts = []
    for schema, paths in delivered_layouts(spark, load_root):
        part = spark.read.schema(schema).parquet(*paths)
        # The last two path segments: run folder and file name.
        part = part.withColumn("source_file", F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)) \
            .withColumn("file_modified_at", F.col("_metadata.file_modification_time"))
        parts.append(part.withColumnsRenamed(_named_hours(part.columns)))
    if not parts:
        raise ValueError(f"no load curves in {load_root}/{EVOLVED_GLOB}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def scan_load_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evolved load rows, all columns unchanged, repeats kept."""
    return read_evolved_load(spark, tables_dir)


# Reference SQL (DuckDB, tables registered as views under their names): the evolved load rows.
EVOLVED_LOAD_SQL = (
    "SELECT * FROM load_curves "
    "WHERE regexp_matches(source_file, '^evolved_[^/]*/[^/]*\\.parquet$')"
)
