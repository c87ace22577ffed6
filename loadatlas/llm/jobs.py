"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadatlas.llm import (archive, id_files, near_dups, ngram_join, packing, pieces, quality, repeated_passages, topk,
                           toxicity)
from loadatlas.llm.token_ids import tokenizer_path
from loadatlas.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_path())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, line and repetition counts of every document and whether it is kept."""
    verdicts = quality.apply_quality_rules(table(spark, sf_dir, "documents"))
    return verdicts.select("doc_id", *quality.ADDED)


def token_id_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, then read position and checksum of each back."""
    path = scratch_path(spark, "token-ids")
    id_files.write_id_files(table(spark, sf_dir, "documents"), path, tokenizer_path())
    return id_files.read_documents(spark, path)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw a third of the labels."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out("doc_id").alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all the others."""
    vectors = topk.integer_vectors(table(spark, sf_dir, "embeddings"))
    return topk.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a content-addressed archive and read the records back."""
    path = scratch_path(spark, "archive")
    archive.write_archive(table(spark, sf_dir, "pages"), path)
    return archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_dups.near_duplicates(table(spark, sf_dir, "documents"), shingle_words=4).drop("text_key")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-byte strings of earlier documents, as counts and a digest."""
    return repeated_passages.remove_repeated_passages(table(spark, sf_dir, "documents"))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document as a count and checksum, decoded again as a test."""
    return pieces.encode_pieces(table(spark, sf_dir, "documents"), tokenizer_path(name="piece_bpe_32k.model"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word n-grams, no link missed."""
    return ngram_join.similar_documents(table(spark, sf_dir, "documents"), words=4, percent=85)
