"""Training jobs end to end: saved artefacts, metric ranges and held-out quality on planted text."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from tidemark.plans.text_jobs import text_sentiment_model


def test_text_model_beats_the_mean_on_planted_words(spark):
    """Titles carry planted words that set the scores; held-out error must beat predicting the mean."""
    rows = []
    for i in range(1200):
        ticker = "AAA" if i % 3 else "BBB"
        good = i % 2 == 0
        # Made-up titles and scores for the test.
        title = ("shares rally on strong results" if good else "shares slump on weak results") + f" item{i % 7}"
        s = 0.6 if good else -0.6
        rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i % 200), ticker, title, s, 0.7 if good else 0.1,
                     0.1 if good else 0.7, 0.2))
    articles = spark.createDataFrame(rows, "date date, ticker string, title string, sentiment_score double, "
                                           "sentiment_positive double, sentiment_negative double, "
                                           "sentiment_neutral double")
    headlines = spark.createDataFrame([(1, "shares rally"), (2, None)], "headline_id long, text string")
    out = tempfile.mkdtemp(prefix="text-model-")
    report = {(r.ticker, r.target): r for r in text_sentiment_model(
        spark, articles, headlines, out, headline_ticker="AAA").collect()}
    assert len(report) == 8
    # The mean predictor's squared error on the score is about 0.36; the text model must do far better.
    for ticker in ("AAA", "BBB"):
        r = report[(ticker, "sentiment_score")]
        assert r.n_val > 0 and r.val_mse < 0.05
    scored = {r.headline_id: r for r in spark.read.parquet(f"{out}/scored_headlines").collect()}
    assert set(scored) == {1, 2} and scored[1].sentiment_score > 0.1
