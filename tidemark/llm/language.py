"""Language identification with a string kernel.

Two texts are compared by the character n-grams of several lengths that both
contain (presence, not frequency), scaled by the number each contains: a
blended-spectrum kernel.  A bounded set of landmark texts stands in for all
training texts (Nyström), and one ridge regression per language on the
landmark kernels tells it from the rest.  A batch of texts is scored by two
matrix products: n-gram presence times landmark presence, then times the
regression weights.

Defined results: a null text, or one without any letter, is ``und`` with score
0; equal texts get equal predictions; long texts are read whole; other columns
are never read.  Without training rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, spread, texts

#: Training texts of each language that a fit reads (about; drawn by a hash of the id).
SAMPLE_PER_LANGUAGE = 400
#: How many of them, over all languages, serve as landmarks.
LANDMARKS = 160
GRAM_LENGTHS = (1, 2, 3)
RIDGE = 1e-3
UNKNOWN = "und"

#: n-grams are told apart by a hash of this many bits.
GRAM_BITS = 20
#: Texts that are scored by one matrix product.
BATCH = 128


class GramReader:
    """Finds the distinct n-grams of texts; keeps one scratch table between calls."""

    def __init__(self) -> None:
        self.last_seen = np.zeros(1 << GRAM_BITS, np.int32)

    def grams(self, text: str) -> np.ndarray:
        """Distinct n-gram codes of a text in lower case; runs of anything but letters count as one space."""
        words = text.translate({ord(c): " " for c in set(text) if not c.isalpha()}).lower().split()
        if not words:
            return np.zeros(0, np.int64)
        points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        codes, code = [], np.zeros(len(points), np.uint64)
        for n in range(1, max(GRAM_LENGTHS) + 1):
            code = (code[:len(points) - n + 1] * np.uint64(1_000_003) + points[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            if n in GRAM_LENGTHS:
                codes.append(code >> np.uint64(64 - GRAM_BITS))
        codes = np.concatenate(codes).astype(np.int64)
        order = np.arange(len(codes), dtype=np.int32)
        self.last_seen[codes] = order
        return codes[self.last_seen[codes] == order]


@dataclass(frozen=True)
class LanguageModel:
    """Landmark presence (known n-grams x landmarks) and ridge weights (landmarks x languages)."""

    languages: tuple[str, ...]
    known: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    @property
    def learnt(self) -> bool:
        """Whether there was any training text."""
        return bool(self.languages)

    def kernels(self, columns: np.ndarray, gram_sets: list[np.ndarray]) -> np.ndarray:
        """Kernel of each text with each landmark; ``columns`` gives a known n-gram's row, -1 for others."""
        presence = np.zeros((len(gram_sets), len(self.known)), np.float32)
        for row, grams in zip(presence, gram_sets):
            found = columns[grams]
            row[found[found >= 0]] = 1 / np.sqrt(max(len(grams), 1))
        return presence @ self.landmarks

    def columns(self) -> np.ndarray:
        columns = np.full(1 << GRAM_BITS, -1, np.int32)
        columns[self.known] = np.arange(len(self.known))
        return columns

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1: the language's share of all positive evidence)."""
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            reader, columns = GramReader(), model.columns()
            for batch in batches:
                langs, scores, waiting = [], [], []
                for text in texts(batch):
                    waiting.append(reader.grams(text))
                    if len(waiting) == BATCH:
                        model._add(columns, waiting, langs, scores)
                        waiting = []
                model._add(columns, waiting, langs, scores)
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                                 ["lang", "score"])

        return language(text)

    def _add(self, columns: np.ndarray, gram_sets: list[np.ndarray], langs: list, scores: list) -> None:
        if not self.languages:
            langs += [UNKNOWN] * len(gram_sets)
            scores += [0.0] * len(gram_sets)
            return
        evidence = np.maximum(self.kernels(columns, gram_sets) @ self.weights, 1e-9) if gram_sets else np.zeros((0, 1))
        best = evidence.argmax(axis=1)
        share = evidence.max(axis=1) / evidence.sum(axis=1)
        for grams, i, s in zip(gram_sets, best, share):
            langs.append(self.languages[i] if len(grams) else UNKNOWN)
            scores.append(float(s) if len(grams) else 0.0)


def fit_model(gram_sets: list[np.ndarray], langs: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Kernel ridge regressions, one language against the rest, over Nyström landmarks.

    ``gram_sets`` are in a random order; landmarks are taken from each language in turn.
    """
    names = tuple(sorted(set(langs)))
    if not names:
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    turns: dict[str, int] = {}
    order = []
    for i, lang in enumerate(langs):
        turns[lang] = turns.get(lang, 0) + 1
        order.append((turns[lang], lang, i))
    chosen = [gram_sets[i] for _, _, i in sorted(order)[:landmarks]]
    known = np.unique(np.concatenate(chosen))
    presence = np.zeros((len(known), len(chosen)), np.float32)
    for j, grams in enumerate(chosen):
        presence[np.searchsorted(known, grams), j] = 1 / np.sqrt(len(grams))
    model = LanguageModel(names, known, presence, np.zeros((len(chosen), len(names)), np.float32))
    kernels = model.kernels(model.columns(), gram_sets).astype(np.float64)
    target = np.array([[lang == name for name in names] for lang in langs], np.float64)
    target /= np.sqrt(target.mean(axis=0))  # so that a rare language is not drowned
    among = (presence.T @ presence).astype(np.float64)
    weights = np.linalg.solve(kernels.T @ kernels + RIDGE * len(langs) * (among + 1e-3 * np.eye(len(chosen))), kernels.T @ target)
    return LanguageModel(names, known, presence, weights.astype(np.float32))


def fit_language(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language.

    The sample is drawn by a hash of ``doc_id`` at a rate that follows from each
    language's count, so it is the same in every run and rare languages keep
    all their rows.  Only n-gram codes of sampled texts reach the Spark driver.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}

    @F.arrow_udf("array<int>")
    def grams_of(column: pa.Array) -> pa.Array:
        reader = GramReader()
        return pa.array([reader.grams(t).astype(np.int32) for t in texts(column)], pa.list_(pa.int32()))

    drawn = F.lit(False)
    for lang, count in counts.items():
        drawn |= (F.col("lang") == lang) & (spread("doc_id") < min(1.0, per_language / count))
    rows = (known.where(drawn).select(grams_of("text").alias("grams"), "lang", spread("doc_id").alias("at")).toArrow()
            .sort_by([("at", "ascending"), ("lang", "ascending")]))
    pairs = [(g.values.to_numpy().astype(np.int64), lang) for g, lang in zip(rows["grams"], rows["lang"].to_pylist()) if len(g)]
    return fit_model([g for g, _ in pairs], [lang for _, lang in pairs])


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from two of three folds of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language(documents.where(fold("doc_id", 3) != 1))
    guess = documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.predict(F.col("text")).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
