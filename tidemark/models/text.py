"""Learning article sentiment from ticker-prefixed titles: one linear model per ticker.

A title is the counts of its word tokens.  Each ticker has a ridge regression of
the four scores on these counts, and its weights are rows ``(ticker, term)``, so
models are stored, joined and applied like any other table.

A fit needs only sums of products of terms and scores.  Titles are brought
together by ticker, in several tasks for a ticker with a large share of the news,
and each task adds up its titles, so what is left is no larger than the
vocabulary; one task per ticker then solves its equations by conjugate gradients.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGETS = ["sentiment_score", "sentiment_positive", "sentiment_negative", "sentiment_neutral"]
MAX_TOKENS = 128
#: Strength of the ridge penalty: a term seen so often in training keeps half of its effect.
PENALTY = 1.0
#: The term of every title; its weight is the ticker's usual tone.
CONSTANT = ""
#: Pairs of terms that are formed at once, and sums that wait to be added to those of the same ticker.
BATCH_PAIRS = 1 << 20
#: Texts of one ticker that a task scores.
TASK_TEXTS = 200_000
PRODUCTS_SCHEMA = "ticker string, a string, b string, total double"
WEIGHTS_SCHEMA = "term string, " + ", ".join(f"{t} double" for t in TARGETS) + ", ticker string"


def model_text(ticker: Column, title: Column) -> Column:
    """What a model reads of a title; a missing title is empty."""
    return F.concat(ticker, F.lit(" : "), F.coalesce(title, F.lit("")))


def title_terms(text: Column, max_tokens: int = MAX_TOKENS) -> Column:
    """The first ``max_tokens`` word tokens of a text, in lower case, and the constant term."""
    tokens = F.slice(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != ""), 1, max_tokens)
    return F.concat(F.array(F.lit(CONSTANT)), tokens)


def _term_codes(joined: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each term of texts joined by spaces the number of its text, and the terms themselves."""
    lists = pc.split_pattern(joined, " ")
    return np.repeat(np.arange(len(joined)), pc.list_value_length(lists).to_numpy(zero_copy_only=False)), pc.list_flatten(lists)


def _products_of(titles: pa.RecordBatch) -> Iterator[pa.Table]:
    """The sums of products over a batch of titles; a pair of terms may come in several tables."""
    title, terms = _term_codes(titles["terms"])
    terms = terms.dictionary_encode()
    order = pc.sort_indices(terms.dictionary)
    names, size = terms.dictionary.take(order), len(order)
    rank = np.empty(size, np.int64)
    rank[order.to_numpy()] = np.arange(size)
    # Each term of a title once, with its count there.
    entries, counts = np.unique(title * size + rank[terms.indices.to_numpy()], return_counts=True)
    title, term = entries // size, entries % size
    tickers = titles["ticker"].dictionary_encode()
    owner = tickers.indices.to_numpy()[title].astype(np.int64) * size + term

    def table(keys: np.ndarray, b: pa.Array, totals: np.ndarray) -> pa.Table:
        return pa.table({"ticker": tickers.dictionary.take(pa.array(keys // size)), "a": pc.binary_join_element_wise("t", names.take(pa.array(keys % size)), ""),
                         "b": b, "total": totals})

    owners, place = np.unique(owner, return_inverse=True)
    for target in TARGETS:
        scores = titles[target].fill_null(0).to_numpy()[title]
        yield table(owners, pa.array([f"s{target}"] * len(owners), pa.string()), np.bincount(place, counts * scores, len(owners)))
    partners = np.searchsorted(title, title, side="right") - np.arange(len(title))
    cuts = np.flatnonzero(np.diff(np.cumsum(partners) // BATCH_PAIRS)) + 1
    for first in np.split(np.arange(len(title)), cuts):
        n = partners[first]
        left = np.repeat(first, n)
        right = left + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        totals = pd.Series((counts[left] * counts[right]).astype(float)).groupby(owner[left] * size + term[right], sort=False).sum()
        keys = totals.index.to_numpy()
        yield table(keys // size, pc.binary_join_element_wise("t", names.take(pa.array(keys % size)), ""), totals.to_numpy())


def _added_up(tables: list[pa.Table]) -> pa.Table:
    keys = ["ticker", "a", "b"]
    summed = pa.concat_tables(tables).group_by(keys).aggregate([("total", "sum")])
    return summed.select([*keys, "total_sum"]).rename_columns([*keys, "total"])


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums over all titles of a task, which come ordered by ticker."""
    waiting, rows, enough = [], 0, BATCH_PAIRS
    for batch in batches:
        for found in _products_of(batch) if batch.num_rows else ():
            waiting.append(found)
            rows += found.num_rows
        if rows > enough:
            summed = _added_up(waiting)
            unfinished = pc.equal(summed["ticker"], batch["ticker"][-1])
            yield from summed.filter(pc.invert(unfinished)).to_batches()
            waiting = [summed.filter(unfinished)]
            rows = waiting[0].num_rows
            enough = max(BATCH_PAIRS, 2 * rows)
    if waiting:
        yield from _added_up(waiting).to_batches()


def _products(corpus: DataFrame) -> DataFrame:
    """Per ticker, sums over its titles of the products of any two columns: term counts and scores.

    A pair comes once from each task that has titles of the ticker.
    """
    titles = corpus.where("ticker IS NOT NULL AND text IS NOT NULL").select(
        "ticker", F.array_join(title_terms(F.col("text")), " ").alias("terms"), *[F.col(t).cast("double").alias(t) for t in TARGETS])
    return titles.hint("rebalance", "ticker").sortWithinPartitions("ticker").mapInArrow(_partial_products, PRODUCTS_SCHEMA)


def solve_ridge(products: pd.DataFrame, penalty: float = PENALTY) -> pd.DataFrame:
    """Weights of each term from the sums of products of one ticker; the constant isn't penalised."""
    is_score = products["b"].str.startswith("s")
    pairs, scores = products[~is_score], products[is_score]
    terms = pd.Index(sorted(set(pairs["a"]) | set(pairs["b"])))
    i, j, v = terms.get_indexer(pairs["a"]), terms.get_indexer(pairs["b"]), pairs["total"].to_numpy()
    off = i != j
    i, j, v = np.concatenate([i, j[off]]), np.concatenate([j, i[off]]), np.concatenate([v, v[off]])
    ridge = np.where(terms == f"t{CONSTANT}", 0.0, penalty)
    diagonal = np.bincount(i[i == j], v[i == j], len(terms)) + ridge
    solved = {"term": terms.str[1:]}
    for target in TARGETS:
        rows = scores[scores["b"] == f"s{target}"]
        right = np.bincount(terms.get_indexer(rows["a"]), rows["total"].to_numpy(), len(terms))
        weights = np.zeros(len(terms))
        left_over = right.copy()
        step = ahead = left_over / diagonal
        size = left_over @ ahead
        enough = 1e-20 * size
        for _ in range(10 * len(terms)):
            if size <= enough:
                break
            moved = np.bincount(i, v * step[j], len(terms)) + ridge * step
            share = size / (step @ moved)
            weights, left_over = weights + share * step, left_over - share * moved
            ahead = left_over / diagonal
            size, before = left_over @ ahead, size
            step = ahead + size / before * step
        solved[target] = weights
    return pd.DataFrame(solved)


def fit_text_models(train: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The weights of one model per ticker, learnt from ``ticker, text`` and the four scores."""

    def fit(products: pd.DataFrame) -> pd.DataFrame:
        return solve_ridge(products, penalty).assign(ticker=products["ticker"].iloc[0])

    return _products(train).groupBy("ticker").applyInPandas(fit, WEIGHTS_SCHEMA)


def _scored(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """The texts of one ticker with their scores; each text's weights are added in the order of its terms."""
    joined = texts["_terms"].combine_chunks()
    text, terms = _term_codes(joined.fill_null(""))
    place = pc.index_in(terms, value_set=weights["term"].combine_chunks())
    known = place.is_valid().to_numpy(zero_copy_only=False)
    text, place = text[known], place.drop_null().to_numpy()
    unscored = joined.is_null().to_numpy(zero_copy_only=False) | (weights.num_rows == 0)
    texts = texts.drop_columns(["_terms", "_part"])
    for target in TARGETS:
        total = np.bincount(text, weights[target].to_numpy()[place], len(joined)).astype(float)
        texts = texts.append_column(f"pred_{target}", pa.array(total, pa.float64(), mask=unscored))
    return texts


def predict_scores(weights: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``pred_*`` for each score to rows with ``ticker`` and ``text``; null where the ticker has no model.

    Equal texts get equal scores whatever else is scored.  The texts of a ticker
    meet its weights in one task, or in several if they are many.
    """
    spark = texts.sparkSession
    many = texts.groupBy("ticker").count().where(F.col("count") > TASK_TEXTS).select("ticker", F.ceil(F.col("count") / TASK_TEXTS).cast("int"))
    parts = F.broadcast(spark.createDataFrame(many.collect(), "ticker string, _parts int"))
    split = texts.join(parts, "ticker", "left").select(
        *texts.columns, F.array_join(title_terms(F.col("text")), " ").alias("_terms"),
        F.pmod(F.xxhash64(*texts.columns), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"))
    copies = weights.join(parts, "ticker", "left").select(
        "ticker", "term", *TARGETS, F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema] + [f"pred_{t} double" for t in TARGETS])
    return split.groupBy("ticker", "_part").cogroup(copies.groupBy("ticker", "_part")).applyInArrow(_scored, schema)


def held_out_errors(weights: DataFrame, rows: DataFrame, is_held_out: Column) -> DataFrame:
    """Per ticker and target: rows learnt from and held out, and the errors of the model and of the mean learnt value over the latter."""
    means = rows.where(~is_held_out).groupBy("ticker").agg(F.count("*").alias("n_train"), *[F.avg(t).alias(f"mean_{t}") for t in TARGETS])
    tested = predict_scores(weights, rows.where(is_held_out)).join(means, "ticker", "left")

    def errors(guess: str, target: str) -> list[Column]:
        error = F.col(f"{guess}_{target}") - F.col(target)
        name = "model" if guess == "pred" else guess
        return [F.avg(error * error).alias(f"{name}_mse"), F.avg(F.abs(error)).alias(f"{name}_mae")]

    summed = tested.groupBy("ticker").agg(F.count("*").alias("n_val"), *[
        F.struct(*errors("pred", t), *errors("mean", t)).alias(t) for t in TARGETS])
    both = means.select("ticker", "n_train").join(summed, "ticker", "full").select(
        "ticker", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_train", "n_val")],
        F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("error")) for t in TARGETS])).alias("e"))
    return both.select("ticker", "e.target", "n_train", "n_val", "e.error.*")
