"""A text quality classifier: a linear support vector machine on naive Bayes features.

A text is the set of its byte trigrams (hashed) and of its adjacent repeated
words.  Each indicator is scaled by the log ratio of its counts in good and
bad texts.  Dual coordinate descent fits the hinge loss on the scaled
indicators, and a logistic curve fitted on held-back folds turns margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table
from eventframe.llm.words import SEGMENT, text_slices, word_hashes

FEATURE_BITS = 16
REPEATS = 8  # indicators for how many words repeat the word before them
FEATURES = (1 << FEATURE_BITS) + REPEATS
SAMPLE = 8000  # labelled texts that the model is fitted on, at most
ACCEPT = 0.3  # score from which a text counts as good


def trigram_numbers(data: np.ndarray) -> np.ndarray:
    """The hashed number of the trigram at every byte.  Only a segment at a time is held in wider integers."""
    numbers = np.empty(max(0, len(data) - 2), dtype=np.uint16)
    for at in range(0, len(numbers), SEGMENT):
        wide = data[at : at + SEGMENT + 2].astype(np.uint32)
        grams = (wide[:-2] << np.uint32(16)) + (wide[1:-1] << np.uint32(8)) + wide[2:]
        numbers[at : at + SEGMENT] = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    return numbers


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The indicators of each text of a string column, as sorted distinct numbers."""
    seen = np.zeros(FEATURES, dtype=bool)
    for first, last, data, offsets in text_slices(column, SEGMENT):
        words, at = word_hashes(data, offsets, lower=True)
        grams = trigram_numbers(data)
        for i in range(last - first):
            seen[grams[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]] = True
            own = words[at[i] : at[i + 1]]
            repeats = int((own[1:] == own[:-1]).sum())
            if repeats:
                level = min(REPEATS, repeats.bit_length())
                seen[FEATURES - REPEATS : FEATURES - REPEATS + level] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``score`` is the probability that a text is good: a logistic curve over a weighted sum of indicators."""

    weights: np.ndarray
    bias: float
    slope: float
    level: float

    def score(self, features: np.ndarray) -> float:
        margin = self.bias
        if len(features):
            margin += float(self.weights[features].sum()) / len(features) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.level, -30, 30))))


def _log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for features, label in zip(texts, good, strict=True):
        counts[int(label), features] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _fit_margins(texts: list[np.ndarray], good: np.ndarray, passes: int = 12, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights on the plain indicators, and the bias, by dual coordinate descent on the squared hinge loss."""
    ratios = _log_count_ratios(texts, good)
    rows = [ratios[f] / max(1, len(f)) ** 0.5 for f in texts]
    signs = np.where(good, 1.0, -1.0)
    # Each class weighs the same in all.
    softness = np.where(good, good.sum(), (~good).sum()) / (len(good) * cost)
    norms = np.array([r @ r for r in rows]) + 1 + softness
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(5)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            features, values = texts[i], rows[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1 + softness[i] * dual[i]
            change = max(-dual[i], -gradient / norms[i])
            if change:
                dual[i] += change
                weights[features] += change * signs[i] * values
                bias += change * signs[i]
    return weights * ratios, bias


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through the labels, by damped Newton steps."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        gradient = inputs.T @ (chance - good) + 1e-3 * curve
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, gradient), -2, 2)
    return float(curve[0]), float(curve[1])


def fit_model(texts: list[np.ndarray], good: np.ndarray, folds: int = 4) -> QualityModel:
    """A model for texts given as indicators, and whether each is good.

    With fewer than ``folds`` texts of either class, every text scores the share of good ones.
    """
    if min(good.sum(), (~good).sum()) < folds:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    fold = np.zeros(len(good), dtype=int)
    for label in (True, False):
        fold[good == label] = np.arange((good == label).sum()) % folds
    margins = np.zeros(len(good))
    for k in range(folds):
        inside = np.flatnonzero(fold != k)
        weights, bias = _fit_margins([texts[i] for i in inside], good[inside], passes=5)
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[texts[i]].sum() / max(1, len(texts[i])) ** 0.5 + bias
    weights, bias = _fit_margins(texts, good)
    return QualityModel(weights, bias, *_fit_curve(margins, good))


def held_out(doc_id: Column) -> Column:
    """Whether labels of a document are kept from training: a fifth of the ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) whose ``quality`` of 0 or 1 is in ``labels``.

    Labels of held-out documents are never read.  Of the others, at most
    ``sample`` are used, those whose ids hash lowest; so many rows of indicators
    reach the driver.  Rows with a null id or label are left out.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )

    def indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array(found, type=pa.binary())], names=["quality", "features"]
            )

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
        .select("text", "quality")
        .mapInArrow(indicators, "quality int, features binary")
        .toArrow()
    )
    texts = [np.frombuffer(f, dtype=np.int32) for f in rows.column("features").to_pylist()]
    good = rows.column("quality").to_numpy() == 1
    order = sorted(range(len(texts)), key=lambda i: (texts[i].tobytes(), good[i]))  # whatever order the rows came in
    return fit_model([texts[i] for i in order], good[order])


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """The model's score of a text column, 0 to 1, higher for better texts.  A null text is an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(features) for features in text_features(texts)], type=pa.float64())

    return score(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model trained on the labels that are not held out.

    Null and repeated ids are carried along, a row for each row.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
