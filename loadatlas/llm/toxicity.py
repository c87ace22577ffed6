"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Texts that nobody marked toxic are not all clean, so treating them as
negatives would teach the model to miss toxicity. Non-negative
positive-unlabelled learning corrects for that: with the share ``prior`` of
toxic texts, the risk on clean texts is the risk on unlabelled texts less
``prior`` times the risk of calling toxic ones clean, and training steps back
whenever that difference falls below zero (Kiryo et al., 2017).

The model is linear over the distinct words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadatlas.llm.textblocks import TextBlock, span_hash, text_blocks

# Texts learnt from: at most this many confirmed toxic ones and this many unlabelled ones.
MAX_POSITIVE, MAX_UNLABELLED = 4_000, 12_000
FEATURE_BITS = 20
# A word is used if its share of the toxic texts differs from that of the others by this many
# standard errors; among a million words, hardly one does so by chance.
MIN_STANDARD_ERRORS = 5.0
# Words that set apart fewer of the toxic texts than this belong to a few related texts.
MIN_GAP = 0.01
STEPS, RATE, DECAY = 1_000, 0.05, 1e-5
TOXIC_AT = 0.7

_EDGE = np.zeros(256, bool)
_EDGE[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every distinct word; case and outer ASCII marks don't count."""
    start, end = block.words()
    owner = block.owner(start)
    for _ in range(3):
        start = start + (_EDGE[block.data[start]] & (end - start > 1))
        end = end - (_EDGE[block.data[end - 1]] & (end - start > 1))
    hashes = span_hash(block.prefix(fold_case=True), start, end) >> np.uint64(64 - FEATURE_BITS)
    pairs = np.unique((owner.astype(np.int64) << FEATURE_BITS) | hashes.astype(np.int64))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known features, sorted by feature, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: TextBlock) -> np.ndarray:
        text, feature = word_features(block)
        total = np.full(len(block), self.bias)
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            weight = np.where(self.features[at] == feature, self.weights[at], 0)
            total += np.bincount(text, weight, minlength=len(block))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit(text: np.ndarray, feature: np.ndarray, positive: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss.

    ``text`` and ``feature`` list the distinct words of each text,
    ``positive`` marks the confirmed toxic texts.
    """
    n_positive, n_unlabelled = int(positive.sum()), int((~positive).sum())
    used, column = np.unique(feature, return_inverse=True)
    in_toxic = np.bincount(column, positive[text], minlength=len(used))
    in_others = np.bincount(column, minlength=len(used)) - in_toxic
    share = (in_toxic + in_others) / max(len(positive), 1)
    error = np.sqrt(share * (1 - share) * (1 / max(n_positive, 1) + 1 / max(n_unlabelled, 1))) + 1e-9
    gap = np.abs(in_toxic / max(n_positive, 1) - in_others / max(n_unlabelled, 1))
    used = used[(gap >= MIN_STANDARD_ERRORS * error) & (gap >= MIN_GAP)]
    if not n_positive or not n_unlabelled or not len(used):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    known = np.isin(feature, used)
    text, column = text[known], np.searchsorted(used, feature[known])
    weights, bias = np.zeros(len(used)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        margin = np.bincount(text, weights[column], minlength=len(positive)) + bias
        toxic = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        clean_loss = np.logaddexp(0, margin)
        clean_risk = clean_loss[~positive].mean() - prior * clean_loss[positive].mean()
        slope = np.where(positive, -prior * toxic / n_positive, toxic / n_unlabelled)
        if clean_risk >= 0:
            slope = slope + np.where(positive, -prior * (1 - toxic) / n_positive, 0)
        else:  # it has begun to call unlabelled toxic texts clean: step back
            slope = -slope
        gradient = np.append(np.bincount(column, slope[text], minlength=len(used)) + DECAY * weights,
                             slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        move = RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel(used, weights, bias)


def held_out(doc_id: str) -> Column:
    """Documents kept out of training: a third, chosen by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", max_positive: int = MAX_POSITIVE,
                   max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Learn from a bounded sample of texts that are not held out.

    Labels of held-out documents are never read. The class prior is the
    toxic share of the labels used. Null labels and null keys are left out; a
    document labelled both ways counts as toxic. Without any toxic or any
    other text the model answers with the prior.
    """
    known = (labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
             .groupBy(F.col(doc_id).alias("key")).agg((F.max(toxic) > 0).alias("is_toxic")))
    share = known.agg(F.avg(F.col("is_toxic").cast("int")).alias("p"), F.count("*").alias("n")).first()
    # An overestimated prior would hold back the scores of toxic texts: take the low end of its range.
    p = share.p or 0.0
    prior = min(max(p - (p * (1 - p) / max(share.n, 1)) ** 0.5, 0.01), 0.5)
    texts = docs.where(F.col(doc_id).isNotNull() & ~held_out(doc_id))
    # The sample is chosen by key alone, so the texts of other documents never leave their files.
    keys = texts.select(F.col(doc_id).alias("key")).join(known.where("is_toxic"), "key", "left")
    order = F.xxhash64("key")
    chosen = (keys.where("is_toxic").select("key", F.lit(True).alias("positive")).orderBy(order).limit(max_positive)
              # Unlabelled texts stand for all texts, so that ``prior`` holds for them.
              .unionByName(keys.select("key", F.lit(False).alias("positive")).orderBy(order).limit(max_unlabelled))
              .distinct())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column(0)):
                owner, feature = word_features(block)
                rows = np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, len(block))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()),
                     batch.column(1).slice(first, len(block))], ["features", "positive"])

    rows = (texts.join(F.broadcast(chosen), F.col(doc_id) == F.col("key"))  # at most the sample's size
            .select(F.col(text).alias("text"), "positive")
            .mapInArrow(features, "features binary, positive boolean").collect())
    rows = sorted(set(rows))  # a text copied many times must not make its own words look toxic
    found = [np.frombuffer(r.features, np.int32) for r in rows]
    if not found:
        return fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), prior)
    return fit(np.repeat(np.arange(len(found)), [len(f) for f in found]),
               np.concatenate(found).astype(np.int64), np.array([r.positive for r in rows]), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_AT`` on), replacing such columns.

    Only the text is looked at. Null and empty texts get the score of a text
    without known words.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(b) for _, b in text_blocks(column))]))

    return (docs.withColumn("score", score(F.col(text)))
            .withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int")))
