"""Jobs over typed headlines: keyword sentiment, fund routing and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.keywords import (
    FUND_KEYWORDS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    keyword_sentiment,
    route_to_ticker,
    sentiment_label,
)
from tidemark.functions.rounding import round_half_even_exact_sql
from tidemark.sources.tables import read_table


def keyword_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return keyword_sentiment(read_table(spark, root, "headlines"))


def route_to_ticker_job(spark: SparkSession, root: str) -> DataFrame:
    return route_to_ticker(read_table(spark, root, "headlines"))


def sentiment_label_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_label(keyword_sentiment(read_table(spark, root, "headlines")))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _hits_sql(words) -> str:
    return " + ".join(f"CAST(contains(t, '{w}') AS INTEGER)" for w in words)


_COUNTS_CTE = f"""counts AS (
  SELECT headline_id, CAST({_hits_sql(POSITIVE_WORDS)} AS DOUBLE) AS p, CAST({_hits_sql(NEGATIVE_WORDS)} AS DOUBLE) AS n
  FROM (SELECT headline_id, lower(coalesce(text, '')) AS t FROM headlines)
)"""

_SHARES_CTE = """shares AS (
  SELECT headline_id,
         CASE WHEN p > n THEN 0.5 + (p / (p + n + 1)) * 0.4 WHEN n > p THEN 0.1 + (p / (p + n + 1)) * 0.2 ELSE 0.33 END AS pos,
         CASE WHEN p > n THEN 0.1 + (n / (p + n + 1)) * 0.2 WHEN n > p THEN 0.5 + (n / (p + n + 1)) * 0.4 ELSE 0.33 END AS neg,
         p = n AS tie
  FROM counts
)"""

_SCORES_CTE = """scores AS (
  SELECT headline_id, CASE WHEN tie THEN 0.0 ELSE pos - neg END AS score, pos, neg,
         greatest(0.1, 1.0 - pos - neg) AS neu
  FROM shares
)"""

_ROUNDED = (f"SELECT headline_id, {round_half_even_exact_sql('score')} AS score, "
            f"{round_half_even_exact_sql('pos / (pos + neg + neu)')} AS positive, "
            f"{round_half_even_exact_sql('neg / (pos + neg + neu)')} AS negative, "
            f"{round_half_even_exact_sql('neu / (pos + neg + neu)')} AS neutral FROM scores")

KEYWORD_SENTIMENT_SQL = f"WITH {_COUNTS_CTE},\n{_SHARES_CTE},\n{_SCORES_CTE}\n" + _ROUNDED

SENTIMENT_LABEL_SQL = f"WITH {_COUNTS_CTE},\n{_SHARES_CTE},\n{_SCORES_CTE},\nrounded AS ({_ROUNDED})\n" + """
SELECT headline_id, score, CASE WHEN score > 0.1 THEN 'Positive' WHEN score < -0.1 THEN 'Negative' ELSE 'Neutral' END
       AS label FROM rounded"""

_FUNDS = list(FUND_KEYWORDS)
_ROUTE_HITS = ", ".join(f"{_hits_sql(FUND_KEYWORDS[f])} AS hits_{f.lower()}" for f in _FUNDS)


def _route_case() -> str:
    """The fund with most hits; earlier funds win ties; no hit gives the first fund."""
    cases = []
    for i, f in enumerate(_FUNDS):
        others = [f"hits_{f.lower()} {'>=' if j > i else '>'} hits_{o.lower()}" for j, o in enumerate(_FUNDS) if o != f]
        cases.append(f"WHEN hits_{f.lower()} > 0 AND " + " AND ".join(others) + f" THEN '{f}'")
    return "CASE " + " ".join(cases) + f" ELSE '{_FUNDS[0]}' END"


ROUTE_TO_TICKER_SQL = f"""
WITH h AS (SELECT headline_id, {_ROUTE_HITS} FROM (SELECT headline_id, lower(coalesce(text, '')) AS t FROM headlines))
SELECT headline_id, {_route_case()} AS ticker, """ + ", ".join(
    f"CAST(hits_{f.lower()} AS INTEGER) AS hits_{f.lower()}" for f in _FUNDS) + " FROM h"
