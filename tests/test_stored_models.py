"""Stored models score as they did before saving, and forecasts are stored once.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.models import text
from tidemark.models.text import TARGETS, fit_text_models, predict_scores
from tidemark.operators.labels import multi_horizon_targets
from tidemark.plans.nightly_jobs import latest_forecasts
from tidemark.plans.text_jobs import score_new_articles, text_model_vs_mean

START = dt.date(2023, 1, 2)


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    rows = [(ticker, START + dt.timedelta(days=i), float(x), float(y), float(100 + 10 * np.sin(i / 9) + x))
            for ticker, n in (("AAA", 260), ("BBB", 230), ("NEW", 12)) for i, (x, y) in enumerate(rng.normal(size=(n, 2)))]
    rows[-1] = (*rows[-1][:3], None, rows[-1][4])
    return spark.createDataFrame(rows, "ticker string, date date, x double, y double, close double").persist()


TITLES = [("AAA", "shares rally again", 0.6), ("AAA", "shares slump", -0.5), ("AAA", "rally fades", 0.1), ("AAA", "shares shares rally", 0.7),
          ("7", "rally", -0.4), ("7", "slump", 0.3), ("7", "slump deepens", 0.5)]


def labelled_titles(spark, rows):
    return spark.createDataFrame([(t, f"{t} : {title}", s, s / 2, -s, 0.1) for t, title, s in rows],
                                 "ticker string, text string, " + ", ".join(f"{t} double" for t in TARGETS))


def test_new_articles_are_scored_by_stored_models_and_rolled_up(spark):
    weights = fit_text_models(labelled_titles(spark, TITLES)).persist()
    day = dt.date(2024, 5, 1)
    articles = spark.createDataFrame([("AAA", day, "shares rally"), ("AAA", day, "shares rally"), ("AAA", day, None), ("ZZZ", day, "shares rally")],
                                     "ticker string, date date, title string")
    out = tempfile.mkdtemp(prefix="scored-") + "/articles"
    found = {r["ticker"]: r for r in score_new_articles(articles, weights, out).collect()}
    assert found["AAA"]["news_count"] == 3 and found["ZZZ"]["news_count"] == 1 and found["ZZZ"]["sentiment_score"] is None
    scores = [r["sentiment_score"] for r in spark.read.parquet(out).where("title IS NOT NULL AND ticker = 'AAA'").collect()]
    assert scores[0] == scores[1]
    alone = predict_scores(weights, spark.createDataFrame([("AAA", "AAA : shares rally")], "ticker string, text string")).first()
    assert alone["pred_sentiment_score"] == scores[0]


def test_text_models_beat_the_mean_on_held_out_titles(spark, data_dir):
    rows = text_model_vs_mean(spark.read.parquet(f"{data_dir}/sf0.001/labelled_titles.parquet")).where("target = 'sentiment_score'").collect()
    assert rows and sum(r["n_val"] * r["model_mse"] for r in rows) <= 0.5 * sum(r["n_val"] * r["mean_mse"] for r in rows)


def test_a_task_adds_up_the_products_of_its_titles(monkeypatch):
    monkeypatch.setattr(text, "BATCH_PAIRS", 4)
    titles = [("AAA" if i < 150 else "BBB", f" w{i % 5} w{i % 3} w{i % 3}", float(i % 4)) for i in range(200)]
    tickers, terms, scores = (list(column) for column in zip(*titles))
    batch = pa.record_batch({"ticker": tickers, "terms": terms, **{t: scores for t in TARGETS}})
    expected = Counter()
    for ticker, title, score in titles:
        counts = Counter(title.split(" "))
        for a in counts:
            expected.update({(ticker, f"t{a}", f"s{target}"): counts[a] * score for target in TARGETS})
            expected.update({(ticker, f"t{a}", f"t{b}"): counts[a] * counts[b] for b in counts if a <= b})
    found = [row for part in text._partial_products(batch.slice(i, 40) for i in range(0, 200, 40)) for row in part.to_pylist()]
    assert len(found) == len(expected)  # once for each pair, however many titles have it
    assert {(r["ticker"], r["a"], r["b"]): r["total"] for r in found} == expected


def test_scores_do_not_depend_on_how_many_tasks_share_a_ticker(spark, monkeypatch):
    weights = fit_text_models(labelled_titles(spark, TITLES)).persist()
    texts = labelled_titles(spark, TITLES + [("ZZZ", "rally", 0.0)]).select("ticker", "text")
    whole = predict_scores(weights, texts).orderBy("ticker", "text").collect()
    monkeypatch.setattr(text, "TASK_TEXTS", 2)
    split = predict_scores(weights, texts)
    assert split.orderBy("ticker", "text").collect() == whole
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "explode(concat" not in plan  # texts are not copied for each of their terms
