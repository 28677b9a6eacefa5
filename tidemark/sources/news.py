"""Raw news search and tone-timeline responses, parsed with ``from_json``.

Payload bodies are parsed JVM-side against a declared schema; a body that is
not valid JSON parses to NULL fields and yields no rows.  Parsing is a
projection plus ``explode``, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARTICLE_FIELDS = ["title", "url", "domain", "seendate"]
ARTICLES_SCHEMA = "struct<articles: array<struct<title: string, url: string, domain: string, seendate: string>>>"
TIMELINE_SCHEMA = "struct<timeline: array<struct<tonemean: double, count: bigint>>>"
MIN_BODY_CHARS = 10


def _parsed(body: str, schema: str) -> Column:
    """The one JSON value that a body holds; NULL if it is not valid JSON or anything follows the value."""
    values = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, values[0])


def _articles(body: str = "body") -> Column:
    return _parsed(body, ARTICLES_SCHEMA)["articles"]


def payload_outcome(body: str = "body") -> Column:
    """Why a news payload gives no article rows (``short_body``, ``invalid_json``,
    ``no_articles``, ``empty_articles``), or ``ok``."""
    b = F.col(body)
    arts = _articles(body)
    valid = F.expr(f"try_parse_json({body})").isNotNull() & _parsed(body, "string").isNotNull()
    return (F.when(b.isNull() | (F.length(b) < MIN_BODY_CHARS), "short_body")
            .when(~valid, "invalid_json")
            .when(arts.isNull(), "no_articles")
            .when(F.size(arts) == 0, "empty_articles")
            .otherwise("ok"))


def parse_news_articles(payloads: DataFrame) -> DataFrame:
    """One row per element of ``articles`` per payload row; ``date`` is the request day.

    Absent or NULL fields become the empty string; text is kept exactly.
    """
    usable = payloads.where(F.length("body") >= MIN_BODY_CHARS)
    exploded = usable.select(F.col("request_date").alias("date"), "ticker", F.explode(_articles()).alias("a"))
    return exploded.select("date", "ticker", *[F.coalesce(F.col(f"a.{f}"), F.lit("")).alias(f) for f in ARTICLE_FIELDS])


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """How many payload rows gave no articles, by reason."""
    return (payloads.select(payload_outcome().alias("reason")).where(F.col("reason") != "ok")
            .groupBy("reason").agg(F.count(F.lit(1)).alias("payloads")))


def parse_tone_timeline(payloads: DataFrame) -> DataFrame:
    """Daily score and article count per ``(ticker, request_date)`` from tone timelines.

    Each timeline element gives ``tonemean / 10`` and ``count`` (absent values
    count as 0); the score is their mean and the count their sum over every
    element of every payload row of the key.
    """
    items = payloads.select("ticker", F.col("request_date").alias("date"),
                            F.explode(_parsed("body", TIMELINE_SCHEMA)["timeline"]).alias("e"))
    return items.groupBy("ticker", "date").agg(
        F.avg(F.coalesce(F.col("e.tonemean"), F.lit(0.0)) / F.lit(10.0)).alias("sentiment_score"),
        F.sum(F.coalesce(F.col("e.count"), F.lit(0).cast("long"))).alias("news_count"),
    ).select("date", "ticker", "sentiment_score", "news_count")
