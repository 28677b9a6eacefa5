"""Text quality scores from a regularised quadratic discriminant.

Each text is reduced to a few counts (letter case, digits, symbols, repeated
words and word pairs, word length), and the counts to shares on a
variance-stabilising scale.  Each class is a Gaussian over these statistics
whose covariance is shrunk towards the pooled one.  The score is the posterior
probability of good quality: the difference of two Mahalanobis log-densities,
computed from Cholesky factors that are kept with the model.

Defined results: a null text counts as empty; an empty text gets a score like
any other; repeated rows get equal scores; other columns are never read.  If
the labels hold one class only, every score is the share of good labels (0.5
without any label).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, spread, texts

#: Labelled documents that a fit reads at most (about; drawn by a hash of the id).
SAMPLE_ROWS = 20_000
#: A document is good if its score is at least this.
GOOD_SCORE = 0.7

#: Words (and bytes) of average text that each text is mixed with, so that the
#: statistics of short texts don't scatter more than those of long ones.
PRIOR_WORDS = 100.0
PRIOR_BYTES = 600.0
SHRINKAGE = 0.05

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\v\f"))
_PROSE_MARKS = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = (_BYTES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _PROSE_MARKS)
_CLASSES = np.stack([_UPPER, _UPPER | _LOWER, _DIGIT, _PROSE_MARKS, _SYMBOL, _SPACE], axis=1).astype(np.float64)

#: Number of shares among the statistics; their parts and totals come first in a count vector.
SHARES = 7
_PRIOR = np.array([PRIOR_BYTES] * 5 + [PRIOR_WORDS] * 2)
COUNTS = 2 * SHARES + 2


def text_counts(text: str) -> list[float]:
    """Parts and totals of each share, then the number of words and of bytes in words."""
    data = text.encode("utf-8", "replace")
    upper, letters, digits, marks, symbols, spaces = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    words = text.split()
    n, size = len(words), len(data)
    return [
        upper, digits, marks, symbols, spaces, len(set(words)), len(set(zip(words, words[1:]))),
        letters, size, size, size, size, n, max(n - 1, 0),
        n, size - spaces,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Class means and inverse Cholesky factors over the transformed statistics."""

    shares: np.ndarray
    means: np.ndarray
    whiten: np.ndarray
    offset: float
    constant: float | None = None

    @property
    def learnt(self) -> bool:
        """Whether the labels were enough to tell texts apart."""
        return self.constant is None

    def statistics(self, counts: np.ndarray) -> np.ndarray:
        part, total = counts[:, :SHARES], counts[:, SHARES:2 * SHARES]
        share = (part + _PRIOR * self.shares) / (total + _PRIOR)
        words, letters = counts[:, -2], counts[:, -1]
        length = np.log((letters + PRIOR_BYTES) / (words + PRIOR_WORDS))
        return np.column_stack([np.arcsin(np.sqrt(np.clip(share, 0, 1))), length, np.log(words + PRIOR_WORDS)])

    def scores(self, counts: np.ndarray) -> np.ndarray:
        if self.constant is not None or not len(counts):
            return np.full(len(counts), self.constant if self.constant is not None else 0.5)
        x = self.statistics(counts)
        bad, good = (np.square((x - m) @ w.T).sum(axis=1) for m, w in zip(self.means, self.whiten))
        return 1 / (1 + np.exp(-np.clip((bad - good) / 2 + self.offset, -500, 500)))

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is of good quality."""
        model = self

        @F.arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            counts = np.array([text_counts(t) for t in texts(column)], np.float64).reshape(-1, COUNTS)
            return pa.array(model.scores(counts))

        return quality_score(text)


def fit_model(counts: np.ndarray, good: np.ndarray) -> QualityModel:
    """The discriminant of count vectors and their labels (1 is good)."""
    rows = [counts[good == label] for label in (0, 1)]
    shares = counts[:, :SHARES].sum(axis=0) / np.maximum(counts[:, SHARES:2 * SHARES].sum(axis=0), 1)
    if min(map(len, rows)) < 2:
        return QualityModel(shares, np.zeros((2, 0)), np.zeros((2, 0, 0)), 0.0, float(good.mean()) if len(good) else 0.5)
    blank = QualityModel(shares, np.zeros((2, 0)), np.zeros((2, 0, 0)), 0.0)
    xs = [blank.statistics(r) for r in rows]
    covariances = [np.cov(x, rowvar=False) for x in xs]
    pooled = sum(len(x) * c for x, c in zip(xs, covariances)) / len(counts)
    floor = 1e-6 * np.eye(len(pooled))
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * c + SHRINKAGE * pooled + floor) for c in covariances]
    half_logdet = [np.log(np.diag(f)).sum() for f in factors]
    offset = np.log(len(rows[1]) / len(rows[0])) + half_logdet[0] - half_logdet[1]
    return QualityModel(shares, np.stack([x.mean(axis=0) for x in xs]), np.stack([np.linalg.inv(f) for f in factors]), float(offset))


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``sample_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``quality``.  The sample is drawn by a hash of
    the id, so it is the same in every run; its size bounds what is broadcast
    and what reaches the Spark driver (a few numbers a document).
    """

    @F.arrow_udf("array<double>")
    def counts_of(column: pa.Array) -> pa.Array:
        return pa.array([[float(x) for x in text_counts(t)] for t in texts(column)], pa.list_(pa.float64()))

    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    share = min(1.0, sample_rows / max(known.count(), 1))
    sample = (known.where(spread("doc_id") < share).groupBy("doc_id").agg(F.max("quality").alias("good")))
    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(counts_of("text").alias("counts"), "good").toArrow())
    counts = np.array(rows["counts"].to_pylist(), np.float64).reshape(-1, COUNTS)
    return fit_model(counts, rows["good"].to_numpy())


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from three of four folds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(documents, labels.where(fold("doc_id", 4) != 2))
    scored = documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
