"""Lexicon scoring against a plain-Python statement of the same rules, on odd and hand-made texts."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from tidemark.functions.lexicon import load_lexicon, score_texts
from tidemark.plans.text_jobs import lexicon_sentiment, texts_to_score
from tidemark.sources.tables import read_table

_STRIP = re.compile(r"^[^\w]+|[^\w]+$")


def _tokens(text):
    out = []
    for piece in re.split(r"\s+", text):
        t = _STRIP.sub("", piece).replace("_", "")
        if len(t) > 1:
            out.append(t)
    return out


def brute_force(text, words, boosters, negators):
    if text is None:
        return None
    toks = _tokens(text)
    if not toks:
        return (0.0, 0.0, 0.0, 1.0)
    low = [t.lower().replace("'", "") for t in toks]
    upper = [t == t.upper() and t != t.lower() for t in toks]
    mixed = 0 < sum(upper) < len(toks)
    but = low.index("but") if "but" in low else None
    vals = []
    for i, w in enumerate(low):
        base = words.get(w, 0.0)
        if base == 0:
            vals.append(0.0)
            continue
        sign = math.copysign(1.0, base)
        v = base
        for k, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k >= 0:
                v += sign * boosters.get(low[i - k], 0.0) * weight
        if mixed and upper[i]:
            v += sign * 0.733
        if any(i - k >= 0 and low[i - k] in negators for k in (1, 2, 3)):
            v *= -0.74
        if but is not None:
            v *= 0.5 if i < but else 1.5 if i > but else 1.0
        vals.append(v)
    total = sum(vals)
    n_q = text.count("?")
    emphasis = min(text.count("!"), 4) * 0.292 + (0.96 if n_q > 3 else n_q * 0.18 if n_q > 1 else 0.0)
    s = total + (math.copysign(emphasis, total) if total != 0 else 0.0)
    pos = sum(v + 1 for v in vals if v > 0)
    neg = sum(v - 1 for v in vals if v < 0)
    neu = float(sum(1 for v in vals if v == 0))
    if pos > -neg:
        pos += emphasis
    elif pos < -neg:
        neg -= emphasis
    denom = pos + abs(neg) + neu
    return (s / math.sqrt(s * s + 15), abs(pos / denom), abs(neg / denom), abs(neu / denom))


def _lexicon_dicts(spark, root):
    rows = read_table(spark, root, "sentiment_lexicon").collect()
    words = {r.token: r.valence for r in rows if r.kind == "word" and r.valence is not None}
    boosters = {r.token: r.valence for r in rows if r.kind == "booster" and r.valence is not None}
    negators = {r.token for r in rows if r.kind == "negator"}
    return words, boosters, negators


# Made-up texts for the test, covering negation, boosters, capitals, "but" and punctuation.
HAND_TEXTS = [
    "record demand", "not good at all", "VERY good but terrible!!!", "", None, "the stock really isn't bad",
    "GREAT gains", "Is this a crash??", "Why??? Why???? fear", "no no no growth", "hardly a loss, but a WIN!",
    "   ", "!!!", "café boom", "plunge\tand\nslump", "BULLISH", "extremely slightly good",
]


def _check(rows, lexicon):
    for text, got in rows:
        want = brute_force(text, *lexicon)
        if want is None:
            assert all(g is None for g in got), text
        else:
            assert all(abs(a - b) < 1e-9 for a, b in zip(got, want)), (text, got, want)


def test_hand_texts_match_rules(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = spark.createDataFrame([(i, t) for i, t in enumerate(HAND_TEXTS)], "id int, text string")
    scored = score_texts(df, "text", load_lexicon(read_table(spark, root, "sentiment_lexicon")))
    rows = [(r.text, (r.compound, r.positive, r.negative, r.neutral)) for r in scored.collect()]
    _check(rows, _lexicon_dicts(spark, root))


def test_odd_tables_match_rules(spark, data_dir):
    root = f"{data_dir}/odd"
    texts = texts_to_score(read_table(spark, root, "news_payloads"), read_table(spark, root, "forum_posts"))
    scored = score_texts(texts, "text", load_lexicon(read_table(spark, root, "sentiment_lexicon")))
    rows = [(r.text, (r.compound, r.positive, r.negative, r.neutral)) for r in scored.collect()]
    assert len(rows) > 0
    _check(rows, _lexicon_dicts(spark, root))


def test_job_covers_every_text(spark, data_dir):
    root = f"{data_dir}/odd"
    payloads, posts = read_table(spark, root, "news_payloads"), read_table(spark, root, "forum_posts")
    out = lexicon_sentiment(payloads, posts, read_table(spark, root, "sentiment_lexicon"))
    assert out.count() == texts_to_score(payloads, posts).count()
    bad = out.where((F.col("compound") < -1) | (F.col("compound") > 1)
                    | (F.abs(F.col("positive") + F.col("negative") + F.col("neutral") - 1) > 1e-9))
    assert bad.count() == 0


def test_random_texts_match_rules(spark, data_dir):
    """Seeded random texts built from lexicon entries, filler, capitals and punctuation."""
    import random

    root = f"{data_dir}/sf0.001"
    words, boosters, negators = _lexicon_dicts(spark, root)
    vocab = sorted(words) + sorted(boosters) + sorted(negators) + ["but", "the", "market", "a", "x", "isn't"]
    rng = random.Random(7)
    texts = []
    for i in range(400):
        toks = []
        for _ in range(rng.randint(0, 25)):
            t = rng.choice(vocab)
            if rng.random() < 0.15:
                t = t.upper()
            if rng.random() < 0.1:
                t += rng.choice(["!", "?", ",", "...", "!!"])
            toks.append(t)
        texts.append((i, rng.choice([" ", "  ", "\t"]).join(toks)))
    df = spark.createDataFrame(texts, "id int, text string")
    scored = score_texts(df, "text", load_lexicon(read_table(spark, root, "sentiment_lexicon")))
    _check([(r.text, (r.compound, r.positive, r.negative, r.neutral)) for r in scored.collect()],
           (words, boosters, negators))


def test_corpus_rules_filter_per_ticker(spark):
    import datetime as dt

    from tidemark.plans.text_jobs import corpus_rules_filter

    # Made-up article rows for the test.
    rows = [("QQQ", dt.date(2020, 6, 1), "old title"), ("QQQ", dt.date(2021, 6, 1), "new title"),
            ("XLI", dt.date(2020, 6, 1), "plain title"), ("XLI", dt.date(2020, 6, 2), "café title"),
            ("SPY", dt.date(2019, 1, 1), "any title")]
    df = spark.createDataFrame(rows, "ticker string, date date, title string")
    kept = df.where(corpus_rules_filter({"QQQ": {"start": "2021-01-01"}, "XLI": {"ascii_titles": True}}))
    assert sorted(r.title for r in kept.collect()) == ["any title", "new title", "plain title"]
