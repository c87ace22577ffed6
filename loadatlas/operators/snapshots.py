"""Tables replaced as a whole: written aside first, then made current by one appended row.

A job that stops while writing leaves the current version as it was; readers
only see versions whose row exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema("number long, folder string, at timestamp").parquet(f"{path}/versions")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the current version; (0, None) before the first."""
    versions = _versions(spark, path)
    last = versions.orderBy(F.desc("number"), F.desc("at")).first() if versions is not None else None
    return (last["number"], last["folder"]) if last else (0, None)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version's rows, or None before the first."""
    folder = current_version(spark, path)[1]
    return None if folder is None else spark.read.parquet(f"{path}/{folder}")


def write_aside(df: DataFrame, path: str) -> str:
    """Write a new version that readers don't see yet; returns its folder."""
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    return folder


def make_current(spark: SparkSession, path: str, folder: str) -> int:
    """Make a written version the current one; returns its number."""
    number = current_version(spark, path)[0] + 1
    spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"),
                          F.current_timestamp().alias("at")) \
        .coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return number
