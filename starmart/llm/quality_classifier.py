"""Quality classifier: a linear support vector machine over n-gram indicators scaled by naive Bayes.

Texts are described by which n-grams they contain, not how often. Each n-gram is
scaled by the logarithm of how much likelier it is in good than in bad texts;
a linear hinge-loss model on top is fitted by dual coordinate descent.

N-grams are of two kinds: three bytes of text in a row, and up to three word
shapes in a row. A word's shape is its letter case and last character, or a mark
that it repeats the word before, so the model sees shouting, symbol noise, tables
and stuttering in any language and with words it never met.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import read_table

#: Hash buckets of the n-grams.
BUCKETS = 1 << 17
#: Most labels that the ratios count, and most texts that the hinge-loss model is fitted on: those whose
#: ids have the smallest hashes. The bounds keep the labels small enough to broadcast, so texts are never shuffled.
RATIO_LABELS, TRAINING_TEXTS = 50_000, 4000
#: Penalty of margin errors, passes over the training texts, and weight of the plain against the averaged model.
COST, EPOCHS, INTERPOLATION = 1.0, 20, 0.5

_SHAPE_OF: dict[bytes, int] = {}


def _shape(word: bytes) -> int:
    """Letter case (none, lower, capital, upper, mixed) and last character of a word in one number."""
    text = word.decode("utf-8", "replace")
    case = 0 if text.lower() == text.upper() else 1 if text.islower() else 3 if text.isupper() and len(text) > 1 else 2 if text[0].isupper() else 4
    last = 0 if text[-1].isalnum() else 1 + ord(text[-1]) % 61
    return 1 + case + 5 * last


def active_buckets(text: str | None) -> np.ndarray:
    """Sorted hash buckets of the n-grams in ``text``; only the bucket every text has for null and empty texts."""
    raw = (text or "").encode("utf-8", "replace")
    bytes_ = np.frombuffer(raw, np.uint8).astype(np.uint32)
    grams = bytes_[:-2] | bytes_[1:-1] << 8 | bytes_[2:] << 16 if len(raw) > 2 else bytes_[:0]
    words = raw.split()
    shapes = np.zeros(len(words), np.uint32)
    before = None
    for i, word in enumerate(words):
        if word == before:
            shapes[i] = 999
            continue
        before = word
        shape = _SHAPE_OF.get(word)
        if shape is None:
            if len(_SHAPE_OF) > 200_000:
                _SHAPE_OF.clear()
            shape = _SHAPE_OF[word] = _shape(word)
        shapes[i] = shape
    kinds = [grams, shapes + (1 << 24), (shapes[1:] * 1000 + shapes[:-1]) + (1 << 25)]
    kinds.append(shapes[2:] * 1_000_000 + shapes[1:-1] * 1000 + shapes[:-2] + (1 << 26))
    hashed = np.concatenate(kinds) * np.uint32(2654435761) >> np.uint32(32 - 17)
    present = np.zeros(BUCKETS, bool)
    present[hashed] = True
    present[0] = True
    return np.nonzero(present)[0]


def log_ratios(labelled: DataFrame) -> np.ndarray:
    """Log of the chance of each bucket in good texts over that in bad ones, from all of ``labelled`` (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[label, active_buckets(text.as_py())] += 1
        used = np.nonzero(seen.any(0))[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["bucket", "bad", "good"])

    counted = labelled.select("text", "label").mapInArrow(count, "bucket long, bad long, good long")
    # At most BUCKETS rows, whatever the number of texts.
    rows = counted.groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    totals = np.ones((2, BUCKETS))
    totals[0, rows["bucket"]] += rows["bad"]
    totals[1, rows["bucket"]] += rows["good"]
    texts = totals[:, 0] - 1
    return np.log(totals[1] / (texts[1] + 2)) - np.log(totals[0] / (texts[0] + 2))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of the squared hinge-loss model on rows of active buckets with values ``scale``.

    Dual coordinate descent: each step solves one text's dual variable exactly
    and updates the weights.
    """
    weights, duals = np.zeros(len(scale)), np.zeros(len(rows))
    diagonal = 0.5 / costs
    norms = np.array([scale[row] @ scale[row] for row in rows]) + diagonal
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in order.permutation(len(rows)):
            row = rows[i]
            gradient = signs[i] * (weights[row] @ scale[row]) - 1 + diagonal[i] * duals[i]
            new = max(duals[i] - gradient / norms[i], 0.0)
            if new != duals[i]:
                weights[row] += (new - duals[i]) * signs[i] * scale[row]
                moved = max(moved, abs(new - duals[i]) * norms[i])
                duals[i] = new
        if moved < 1e-3:
            break
    return weights


class QualityModel:
    """Bucket weights, and the slope and shift that turn margins into probabilities."""

    def __init__(self, weights: np.ndarray, slope: float, shift: float):
        self.weights, self.slope, self.shift = weights.astype(np.float64), slope, shift

    def score(self, text: str | None) -> float:
        margin = float(self.weights[active_buckets(text)].sum())
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, label) of ``docs`` with one of the ``most`` labels whose ids have the smallest hashes."""
    chosen = labels.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def training_rows(labelled: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Active buckets and labels of at most ``TRAINING_TEXTS`` texts. A text of any length takes 16 KB at most."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for text in batch.column(0):
                present = np.zeros(BUCKETS, bool)
                present[active_buckets(text.as_py())] = True
                packed.append(zlib.compress(np.packbits(present).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], names=["buckets", "label"])

    described = labelled.select("text", "label").mapInArrow(describe, "buckets binary, label int")
    # Ids that repeat in the documents can match more rows than there are labels.
    sample = described.orderBy(F.xxhash64("buckets"), "label").limit(TRAINING_TEXTS).collect()
    rows = [np.nonzero(np.unpackbits(np.frombuffer(zlib.decompress(row["buckets"]), np.uint8)))[0] for row in sample]
    return rows, np.array([row["label"] for row in sample], dtype=float)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) covers.

    Without texts of both labels every score is the share of label 1.
    """
    ratios = log_ratios(labelled_texts(docs, labels, RATIO_LABELS))
    rows, labels = training_rows(labelled_texts(docs, labels, TRAINING_TEXTS))
    if len(set(labels)) < 2:
        share = labels.mean() if len(labels) else 0.5
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log((share + 0.01) / (1.01 - share))))
    # Both labels weigh the same in all, and long texts do not outweigh short ones.
    costs = COST * np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    scale = ratios / np.sqrt(np.mean([np.square(ratios[row]).sum() for row in rows]))
    fitted = fit_hinge(rows, np.where(labels == 1, 1.0, -1.0), scale, costs)
    mean = np.abs(fitted).mean()
    weights = (INTERPOLATION * fitted + (1 - INTERPOLATION) * mean) * scale
    margins = np.array([weights[row].sum() for row in rows])
    slope, shift = 1.0, 0.0
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        spread = chance * (1 - chance)
        inputs = np.stack([margins, np.ones_like(margins)])
        hessian = (inputs * spread) @ inputs.T + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (labels - chance) - 0.1 * np.array([slope - 1, shift]))
        slope, shift = slope + step[0], shift + step[1]
    return QualityModel(weights, float(slope), float(shift))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score of every row. Null texts score as empty ones; repeated rows score each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, score double")


def is_held_out(doc_id, parts: int):
    """Whether the checksum of the id, as text, puts a document in the part kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    scored = score_quality(docs, fit_quality(docs, labels.where(~is_held_out(F.col("doc_id"), 5))))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id"), 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
