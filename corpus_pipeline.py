"""From raw documents to token digests of a clean, deduplicated training corpus.

Each stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage
before it kept, and returns a DataFrame.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import encoded_digests
from tidemark.llm.decontaminate import without_leaks
from tidemark.llm.language import UNKNOWN, fit_language
from tidemark.llm.quality import GOOD_SCORE, fit_quality
from tidemark.llm.simhash import without_near_duplicates
from tidemark.session import work_path

#: A text whose best language has a smaller share of the evidence is in no language the model knows.
LEAST_LANGUAGE_SCORE = 0.3


#: Documents that Spark hands to Python at once; some are long, and several batches are in memory at a time.
BATCH_DOCUMENTS = 1000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage with a smaller limit on the documents that wait in memory between Spark and Python."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_DOCUMENTS)
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if the labels don't show it both good and bad texts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.learnt:
        return docs
    return docs.where(model.score(F.col("text")) >= GOOD_SCORE)


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; all of them if none names its language."""
    model = fit_language(docs)
    if not model.learnt:
        return docs
    guess = model.predict(F.col("text"))
    told = docs.select(F.struct(*docs.columns).alias("doc"), guess.alias("guess"))
    return told.where((F.col("guess.lang") != UNKNOWN) & (F.col("guess.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


@in_small_batches
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; ids may be null or repeated."""
    return without_near_duplicates(docs)


@in_small_batches
def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the remaining documents."""
    return encoded_digests(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_leaked_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read back before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
