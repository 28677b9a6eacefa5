"""Text scoring jobs over articles and forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lexicon import SCORE_COLUMNS, load_lexicon, score_texts
from tidemark.models.store import newest_version, save_version
from tidemark.models.text import TARGETS, fit_text_models, held_out_errors, model_text, predict_scores
from tidemark.operators.splits import random_holdout
from tidemark.plans.label_jobs import ascii_only, clean_article_corpus
from tidemark.session import lasting_path, work_path
from tidemark.sources.news import parse_news_articles
from tidemark.sources.social import distinct_posts, utc_date
from tidemark.sources.tables import read_table

SCORED_TEXT_COLUMNS = ["source", "ticker", "date", "item_id", *SCORE_COLUMNS]


def texts_to_score(payloads: DataFrame, posts: DataFrame) -> DataFrame:
    """Article titles from news responses and whole post texts (title, a space, the full body)."""
    articles = parse_news_articles(payloads).select(
        F.lit("article").alias("source"), "ticker", "date", F.col("url").alias("item_id"), F.col("title").alias("text"))
    social = distinct_posts(posts).select(
        F.lit("post").alias("source"), "ticker", utc_date().alias("date"), F.col("post_id").cast("string").alias("item_id"),
        F.concat(F.col("title"), F.lit(" "), F.coalesce(F.col("selftext"), F.lit(""))).alias("text"))
    return articles.unionByName(social)


def lexicon_sentiment(payloads: DataFrame, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound score and shares of every article title and post text."""
    scored = score_texts(texts_to_score(payloads, posts), "text", load_lexicon(lexicon))
    return scored.select(*SCORED_TEXT_COLUMNS)


def lexicon_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_sentiment(read_table(spark, root, "news_payloads"), read_table(spark, root, "forum_posts"),
                             read_table(spark, root, "sentiment_lexicon"))


def corpus_rules_filter(rules: dict[str, dict]) -> F.Column:
    """One filter applying per-ticker corpus rules: ``start`` (first date kept) and ``ascii_titles``.

    Tickers without a rule keep every row.
    """
    keep = ~F.col("ticker").isin(list(rules)) if rules else F.lit(True)
    for ticker, rule in rules.items():
        cond = F.col("ticker") == F.lit(ticker)
        if rule.get("start") is not None:
            cond = cond & (F.col("date") >= F.lit(rule["start"]).cast("date"))
        if rule.get("ascii_titles"):
            cond = cond & ascii_only("title")
        keep = keep | cond
    return keep


def text_sentiment_model(spark: SparkSession, articles: DataFrame, headlines: DataFrame, out: str,
                         headline_ticker: str = "QQQ", holdout: float = 0.1, seed: int = 42,
                         corpus_rules: dict[str, dict] | None = None, models_path: str | None = None) -> DataFrame:
    """Fit the text models, report validation error per ticker and target, save them and score headlines.

    The corpus is the clean labelled articles, optionally narrowed per ticker
    by ``corpus_rules`` (for example ``{"QQQ": {"start": "2021-01-01"},
    "XLI": {"ascii_titles": True}}``), split by a seeded holdout of about
    ``holdout``.  Headlines are scored as ``headline_ticker : text`` and
    written under ``out``.  Each ticker's model has a folder of its own under
    ``models_path``, by default in ``out``.
    """
    if corpus_rules:
        articles = articles.where(corpus_rules_filter(corpus_rules))
    corpus = random_holdout(clean_article_corpus(articles), fraction=holdout, seed=seed)
    models_path = models_path or f"{out}/models"
    save_version(fit_text_models(corpus.where("split = 'train'")), models_path, partition_by=("ticker",))
    models = newest_version(spark, models_path)
    errors = held_out_errors(models, corpus, F.col("split") == "validation")
    errors.select("ticker", "target", "n_train", "n_val", F.col("model_mse").alias("val_mse"), F.col("model_mae").alias("val_mae")) \
        .write.mode("overwrite").parquet(f"{out}/validation")
    prefixed = headlines.select("headline_id", F.lit(headline_ticker).alias("ticker"), model_text(F.lit(headline_ticker), F.col("text")).alias("text"))
    predict_scores(models, prefixed).select("headline_id", "ticker", *[F.col(f"pred_{t}").alias(t) for t in TARGETS]) \
        .write.mode("overwrite").parquet(f"{out}/scored_headlines")
    return spark.read.parquet(f"{out}/validation")


def text_sentiment_model_job(spark: SparkSession, root: str) -> DataFrame:
    return text_sentiment_model(spark, read_table(spark, root, "news_articles"), read_table(spark, root, "headlines"),
                                work_path(spark, "text-sentiment"), models_path=lasting_path(spark, "title-models", root))


def score_new_articles(articles: DataFrame, models: DataFrame, out: str) -> DataFrame:
    """Score parsed articles with stored text models, write them under ``out``, and roll them up per ticker and day.

    Articles of tickers without a model count, but have no scores.
    """
    texts = articles.withColumn("text", model_text(F.col("ticker"), F.col("title")))
    predict_scores(models, texts).drop("text").withColumnsRenamed({f"pred_{t}": t for t in TARGETS}).write.parquet(out)
    score, *shares = TARGETS
    return articles.sparkSession.read.parquet(out).groupBy("ticker", "date").agg(
        F.avg(score).alias(score), F.stddev_samp(score).alias("sentiment_std"), *[F.avg(s).alias(s) for s in shares],
        F.count("*").alias("news_count"))


def score_new_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment of the articles in all news responses, by the newest stored text models; these are trained only if there are none."""
    path = lasting_path(spark, "title-models", root)
    models = newest_version(spark, path)
    if models is None:
        text_sentiment_model_job(spark, root)
        models = newest_version(spark, path)
    return score_new_articles(parse_news_articles(read_table(spark, root, "news_payloads")), models, work_path(spark, "scored-articles"))


def text_model_vs_mean(titles: DataFrame, held_out_days: tuple[int, ...] = (10, 20, 30)) -> DataFrame:
    """Errors of the text models and of each ticker's mean on titles of some days of the month, which neither has seen."""
    complete = titles.na.drop(subset=["title", *TARGETS])  # drops NaN too
    corpus = complete.select("ticker", "date", model_text(F.col("ticker"), F.col("title")).alias("text"), *TARGETS)
    held_out = F.dayofmonth("date").isin(*held_out_days)
    errors = held_out_errors(fit_text_models(corpus.where(~held_out)), corpus, held_out).where("n_train > 0 AND n_val > 0")
    return errors.withColumn("beats_mean", F.col("model_mse") < F.col("mean_mse"))


def text_model_vs_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return text_model_vs_mean(read_table(spark, root, "labelled_titles"))
