"""Prepare a text corpus for training: filter, remove duplicates, pack.

``run(spark, folder)`` takes the folder's ``documents`` through the stages
below. Each stage's result is written to the shared scratch folder and read
back, so a lost executor or a later stage never repeats an earlier one. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.llm import near_dups, packing, quality, repeated_passages, toxicity
from loadatlas.llm.components import stored
from loadatlas.llm.token_ids import tokenizer_path
from loadatlas.operators.joins import sized_broadcast
from loadatlas.session import scratch_path

# Largest list of rejected ids that is broadcast; beyond it, Spark shuffles for the join.
BROADCAST_LIMIT = 32 << 20


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, with the others in a struct ``row`` that no operator's columns can clash with."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*columns, F.struct(*others).alias("row"))


def _as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the folder's labels, calls toxic."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _as_before(toxicity.score_toxicity(_with_row(docs, "doc_id", "text"), model).where("predicted = 0"), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that break the base rules or are unlike any language."""
    return _as_before(quality.apply_quality_rules(_with_row(docs, "text", "lang")).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows that share an id are told apart by their texts; of rows that share
    both, one stays. Rows without an id all stay.
    """
    groups = stored(near_dups.near_duplicates(docs).where("doc_id is not null").select("doc_id", "text_key", "kept"),
                    "near-duplicates")
    key = [docs["doc_id"] == F.col("id"), near_dups.text_key(docs["text"]) == F.col("text_key")]

    def listed(rows: DataFrame) -> DataFrame:
        return sized_broadcast(rows.select(F.col("doc_id").alias("id"), "text_key").distinct(), BROADCAST_LIMIT)

    repeated = groups.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    once = docs.join(listed(groups.where("not kept").unionByName(repeated, allowMissingColumns=True)), key, "left_anti")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(listed(repeated), key, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of earlier documents; a document with no word left goes. ``n_chars`` is counted anew."""
    cut = repeated_passages.remove_repeated_passages(_with_row(docs, "doc_id", "text"), with_text=True, carry=("row",))
    left = cut.where("n_removed = 0 or kept_text rlike '[^ \\\\t-\\\\r]'").withColumnRenamed("kept_text", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("row", F.col("row").withField("n_chars", F.char_length("text").cast("long")))
    return _as_before(left, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4,096 ids, one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; returns the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
