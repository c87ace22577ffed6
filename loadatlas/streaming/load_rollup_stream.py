"""Streaming place roll-up: keep the roll-up current while load files arrive.

Files landing in ``<load_root>/evolved_*/`` are picked up in modification
order by Spark's file stream source; the crosswalk is a static table.
Each micro-batch joins its load rows to the crosswalk and updates running
per-group sums held in Spark's state store. In update mode only the groups
a batch changed are emitted, and ``foreachBatch`` writes a new version of the
result table with them, which becomes current in one step.

Restarts resume from the checkpoint: the file source remembers which files
were processed and the state store holds the sums as of the last finished
batch, so no file is skipped or counted twice. The upsert writes totals,
not increments, so replaying a batch after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from loadatlas.operators.apportion import ceiling_as_double, crosswalk_join
from loadatlas.operators.joins import sized_broadcast
from loadatlas.operators.snapshots import make_current, read_current, write_aside
from loadatlas.schema import HOURS
from loadatlas.sources.load_curves import EVOLVED_GLOB

KEYS = ["place_name", "charge_category", "scenario", "year"]

# Columns of a delivered load-curve file (a streaming source needs its schema up front).
LOAD_FILE_SCHEMA = StructType(
    [StructField("geoid", StringType()), StructField("charge_category", StringType()),
     StructField("scenario", StringType()), StructField("year", LongType()),
     StructField("ports", LongType())]
    + [StructField(h, DoubleType()) for h in HOURS]
)


def running_sums(load: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Streaming aggregate: weighted hour sums and the raw port sum per group."""
    xw = sized_broadcast(crosswalk.select("destination_bgrp", "charger_type", "weight",
                                          "place_name"))
    pairs = crosswalk_join(load, xw)
    w = F.col("weight")
    return pairs.groupBy(*KEYS).agg(*[F.sum(w * F.col(h)).alias(h) for h in HOURS],
                                    F.sum(F.col("ports") * w).alias("port_sum"))


def upsert_groups(result_path: str):
    """``foreachBatch`` function replacing the changed groups of the result table."""

    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.persist()  # else each use below would run the batch again
        fresh = changed.select(*KEYS, *HOURS, ceiling_as_double(F.col("port_sum")).alias("ports"))
        current = read_current(spark, result_path)
        if current is not None:
            keep = current.alias("c").join(
                fresh.select(*KEYS).alias("f"),
                [F.col(f"c.{k}").eqNullSafe(F.col(f"f.{k}")) for k in KEYS], "left_anti")
            fresh = keep.select(fresh.columns).unionByName(fresh)
        make_current(spark, result_path, write_aside(fresh, result_path))
        changed.unpersist()

    return apply


def start_place_rollup_stream(spark: SparkSession, load_root: str, crosswalk: DataFrame,
                              result_path: str, checkpoint_path: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming roll-up over ``<load_root>/evolved_*/*.parquet``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    # Oldest files first; no age limit, so a late delivery with an old
    # modification time is still picked up.
    reader = spark.readStream.schema(LOAD_FILE_SCHEMA).option("latestFirst", "false") \
        .option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    load = reader.parquet(f"{load_root.rstrip('/')}/{EVOLVED_GLOB}")
    sums = running_sums(load, crosswalk)
    writer = sums.writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint_path) \
        .foreachBatch(upsert_groups(result_path.rstrip("/")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The maintained roll-up table."""
    return read_current(spark, result_path.rstrip("/")).select(*KEYS, *HOURS, "ports")
