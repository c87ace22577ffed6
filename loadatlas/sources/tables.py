"""Reading the delivered tables.

Each input table is a Parquet file or folder named ``<table>.parquet`` inside
a tables folder. Schemas come from the Parquet footers; each job checks the
columns it needs before doing any work and passes the others through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a tables folder (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Fail before any work when ``df`` lacks a column the job needs."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
