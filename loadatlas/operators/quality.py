"""Input checks: flagging load rows, counting repeats, profiling columns.

All checks are single aggregations (or one window) over the whole input;
none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadatlas.functions.text import is_block_group_id
from loadatlas.operators.joins import sized_broadcast
from loadatlas.schema import HOURS

LOAD_ISSUES = ["null_geoid", "bad_geoid", "null_year", "null_ports", "null_hour",
               "negative_hour", "unknown_category"]


def flag_load_rows(load: DataFrame, charger_types: DataFrame) -> DataFrame:
    """Add ``issues``: the reasons a load row cannot be apportioned cleanly.

    ``charger_types`` is a one-column table of the crosswalk's charger types;
    a charge category equal to none of them (exactly) is unknown. The few
    distinct types are broadcast: shuffled by category, the load would end up
    in a handful of tasks.
    """
    types = sized_broadcast(charger_types.select(F.col("charger_type").alias("_known_type")).distinct())
    joined = load.join(types, load["charge_category"] == F.col("_known_type"), "left")
    any_null_hour = F.lit(False)
    any_negative = F.lit(False)
    for h in HOURS:
        any_null_hour = any_null_hour | F.col(h).isNull()
        any_negative = any_negative | F.coalesce(F.col(h) < 0, F.lit(False))
    checks = {
        "null_geoid": F.col("geoid").isNull(),
        "bad_geoid": F.col("geoid").isNotNull() & ~is_block_group_id(F.col("geoid")),
        "null_year": F.col("year").isNull(),
        "null_ports": F.col("ports").isNull(),
        "null_hour": any_null_hour,
        "negative_hour": any_negative,
        "unknown_category": F.col("_known_type").isNull(),
    }
    issues = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()]),
                      lambda x: x.isNotNull())
    return joined.withColumn("issues", issues).drop("_known_type")


def issue_counts(flagged: DataFrame) -> DataFrame:
    """Rows raising each issue, per delivered file."""
    return flagged.select("source_file", F.explode("issues").alias("issue")) \
        .groupBy("source_file", "issue").agg(F.count("*").alias("rows"))


def repeated_row_counts(df: DataFrame, per: str) -> DataFrame:
    """Per value of ``per``: rows, distinct rows (nulls equal) and the difference."""
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    out = copies.groupBy(per).agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
    return out.select(per, "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def column_profile(tagged: DataFrame, keys: Sequence[str], value: str, malformed) -> DataFrame:
    """Rows, nulls, malformed and distinct non-null values per ``keys``."""
    v = F.col(value)
    return tagged.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.count(F.when(v.isNotNull() & malformed(v), 1)).alias("malformed"),
        F.count_distinct(v).alias("distinct_values"))
