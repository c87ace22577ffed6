"""Census inputs as delivered by the ACS data service.

A reply of the service is a JSON array of arrays: the first inner array is
the header (variable codes, then the geography columns), each following one
is a row of strings. ``read_acs_replies`` turns a folder of such replies (one
file per state request) into one table with one column per header name.
Block-group estimates may also arrive in long form (one row per variable);
``block_groups_from_long`` pivots them to the wide table the jobs use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.schema import ACS_CODES


def read_acs_replies(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of every reply under ``path`` as string columns named by the header.

    ``columns`` lists the header names to keep (for places: ``NAME``, the
    variable codes, ``state``, ``place``); a name missing from a reply gives
    null. Each file is one reply.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", "array<array<string>>").alias("reply"))
    rows = parsed.select(F.col("reply")[0].alias("header"),
                         F.posexplode(F.slice("reply", 2, F.greatest(F.size("reply") - 1, F.lit(1))))
                         .alias("pos", "row")).where(F.size("row") > 0)
    mapped = rows.select(F.map_from_arrays("header", "row").alias("m"))
    return mapped.select(*[F.col("m")[c].alias(c) for c in columns])


def block_groups_from_long(long: DataFrame, codes: Sequence[str] = ACS_CODES) -> DataFrame:
    """Wide block-group table from long rows (GEOID, NAME, variable, estimate, moe).

    Each variable code ``X_nnnE`` gives the columns ``X_nnnE`` (estimate) and
    ``X_nnnM`` (margin of error). The pivot values are listed, so Spark needs
    no extra pass to find them.
    """
    base = [c[:-1] for c in codes]
    g = long.withColumn("variable", F.regexp_replace("variable", "E$", "")) \
        .groupBy("GEOID", "NAME").pivot("variable", base) \
        .agg(F.first("estimate").alias("E"), F.first("moe").alias("M"))
    cols = []
    for b in base:
        cols += [F.col(f"{b}_E").cast("double").alias(f"{b}E"),
                 F.col(f"{b}_M").cast("double").alias(f"{b}M")]
    return g.select("GEOID", "NAME", *cols)
