"""Lexicon sentiment: a compound score and positive, negative and neutral shares per text.

The rules follow the published valence-aware method for short social text
(Hutto and Gilbert, ICWSM 2014), with the lexicon supplied as a table of
``(token, valence, kind)`` rows, ``kind`` being ``word``, ``booster`` or
``negator``:

* Tokens are the whitespace-separated pieces of the text with leading and
  trailing punctuation removed; one-character pieces are dropped.  Lookups
  use the lower-cased token with apostrophes removed ("don't" -> "dont").
* A word's valence is raised in magnitude by each booster among the three
  tokens before it (weights 1, 0.95, 0.9 by distance) and by 0.733 when the
  word is in capitals while the text is not all capitals.
* A negator among the three tokens before a word multiplies it by -0.74.
* With "but" in the text, words before the first "but" count half and words
  after it one and a half times.
* Exclamation marks (up to four, 0.292 each) and repeated question marks add
  emphasis in the direction of the sum.
* ``compound = s / sqrt(s^2 + 15)`` for the emphasised sum ``s``.  The shares
  weigh each sentiment word by ``|valence| + 1`` against one per neutral token.

A text without tokens is wholly neutral (compound 0, neutral share 1); a NULL
text gives NULL scores.

The lexicon may have any size: the distinct texts' tokens are joined with it, and
each text gets the few entries that it uses.  Every rule is then a built-in
array expression evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the scoring rules (see the module docstring).
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
EXCLAMATION_BOOST = 0.292
EXCLAMATION_MAX = 4
QUESTION_BOOST = 0.18
QUESTION_CAP = 0.96
NORMALIZE_ALPHA = 15.0

SCORE_COLUMNS = ["compound", "positive", "negative", "neutral"]


def load_lexicon(table: DataFrame) -> DataFrame:
    """One row per looked-up token of a ``(token, valence, kind)`` table: its ``word`` and ``booster`` valence, and ``negator``."""
    def valence(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("valence"))).alias(kind)

    return table.groupBy(_lookup_form(F.col("token")).alias("token")).agg(
        valence("word"), valence("booster"), F.max(F.col("kind") == "negator").alias("negator"))


def _lookup_form(token: Column) -> Column:
    return F.regexp_replace(F.lower(token), "'", "")


def _used_entries(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """For each distinct text with lexicon tokens: its words and boosters as maps, and its negators."""
    def entries(kind: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col(kind).isNotNull(), F.struct("token", kind))))

    distinct = df.select(F.col(text).alias("_lx_text")).distinct()
    found = distinct.select("_lx_text", F.explode(F.array_distinct(F.transform(
        tokens(F.col("_lx_text")), _lookup_form))).alias("token")).join(lexicon, "token")
    return found.groupBy("_lx_text").agg(
        entries("word").alias("_lx_words"), entries("booster").alias("_lx_boosters"),
        F.collect_list(F.when(F.col("negator"), F.col("token"))).alias("_lx_negators"))


def tokens(text: Column) -> Column:
    """Whitespace pieces with leading and trailing punctuation removed, longer than one character."""
    pieces = F.split(text, r"\s+")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda t: F.length(t) > 1)


def _count_char(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _shifted(values: Column, n: Column, k: int) -> Column:
    """``values`` moved ``k`` places later, NULL-padded at the front (the token ``k`` places before)."""
    return F.concat(F.array_repeat(F.lit(None).cast("string"), F.least(F.lit(k), n)),
                    F.slice(values, 1, F.greatest(n - k, F.lit(0))))


def score_texts(df: DataFrame, text: str, lexicon: DataFrame, prefix: str = "") -> DataFrame:
    """Append ``compound``, ``positive``, ``negative`` and ``neutral`` (each with ``prefix``) for ``text``.

    Every per-text quantity (token neighbours, the capitals test, the place
    of "but") is built once as an array or a scalar before the per-token
    pass, so the cost is linear in the length of the text.
    """
    tok, low, val, n = "_lx_tok", "_lx_low", "_lx_val", "_lx_n"
    out = df.join(_used_entries(df, text, lexicon), F.col(text) == F.col("_lx_text"), "left")
    out = out.withColumn(tok, tokens(F.col(text)))
    out = out.withColumn(low, F.transform(F.col(tok), _lookup_form))
    out = out.withColumn(n, F.size(F.col(tok)))
    upper = F.transform(F.col(tok), _is_upper)
    uppers = F.size(F.filter(F.col(tok), _is_upper))
    mixed_case = (uppers > 0) & (uppers < F.col(n))
    but_at = F.array_position(F.col(low), "but").cast("int")
    position = F.when(but_at == 0, F.array_repeat(F.lit(1.0), F.col(n))).otherwise(F.concat(
        F.array_repeat(F.lit(BEFORE_BUT), but_at - 1), F.array(F.lit(1.0)),
        F.array_repeat(F.lit(AFTER_BUT), F.col(n) - but_at)))
    out = out.select("*", *[_shifted(F.col(low), F.col(n), k).alias(f"_lx_p{k}") for k in (1, 2, 3)],
                     upper.alias("_lx_upper"), F.array_repeat(mixed_case, F.col(n)).alias("_lx_mixed"),
                     position.alias("_lx_pos"))
    zipped = F.arrays_zip(F.col(low), F.col("_lx_p1"), F.col("_lx_p2"), F.col("_lx_p3"), F.col("_lx_upper"),
                          F.col("_lx_mixed"), F.col("_lx_pos"))

    def lookups(x: Column) -> Column:
        """Each token's lexicon lookups, computed once: valence, booster sum, negation, capitals, place."""
        boost = sum(F.coalesce(F.try_element_at(F.col("_lx_boosters"), x[f"_lx_p{k}"]), F.lit(0.0)) * w
                    for k, w in enumerate(BOOSTER_DISTANCE_WEIGHTS, start=1))
        negated = F.lit(False)
        for k in range(1, 4):
            negated = negated | F.coalesce(F.array_contains(F.col("_lx_negators"), x[f"_lx_p{k}"]), F.lit(False))
        return F.struct(F.coalesce(F.try_element_at(F.col("_lx_words"), x[low]), F.lit(0.0)).alias("base"),
                        boost.alias("boost"), negated.alias("negated"),
                        (x["_lx_mixed"] & x["_lx_upper"]).alias("caps"), x["_lx_pos"].alias("place"))

    def valence(y: Column) -> Column:
        sign = F.signum(y["base"])
        v = y["base"] + sign * y["boost"] + F.when(y["caps"], sign * CAPS_BOOST).otherwise(F.lit(0.0))
        v = F.when(y["negated"], v * NEGATION_FACTOR).otherwise(v)
        return F.when(y["base"] == 0, F.lit(0.0)).otherwise(v * y["place"])

    out = out.withColumn("_lx_look", F.transform(zipped, lookups))
    out = out.withColumn(val, F.transform(F.col("_lx_look"), valence))
    # Per-text sums, each computed once and kept as a column for the formulas below.
    n_q = _count_char(F.col(text), "?")
    out = out.select(
        *df.columns, n,
        F.aggregate(F.col(val), F.lit(0.0), lambda a, x: a + x).alias("_lx_sum"),
        F.aggregate(F.filter(F.col(val), lambda x: x > 0), F.lit(0.0), lambda a, x: a + x + 1).alias("_lx_possum"),
        F.aggregate(F.filter(F.col(val), lambda x: x < 0), F.lit(0.0), lambda a, x: a + x - 1).alias("_lx_neg"),
        F.size(F.filter(F.col(val), lambda x: x == 0)).cast("double").alias("_lx_neu"),
        (F.least(_count_char(F.col(text), "!"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_BOOST
         + F.when(n_q > 3, F.lit(QUESTION_CAP)).when(n_q > 1, n_q * QUESTION_BOOST).otherwise(F.lit(0.0))
         ).alias("_lx_emph"))
    total, pos, neg, emphasis = F.col("_lx_sum"), F.col("_lx_possum"), F.col("_lx_neg"), F.col("_lx_emph")
    out = out.select(
        *df.columns, n, "_lx_neu", (total + F.signum(total) * emphasis).alias("_lx_s"),
        F.when(pos > -neg, pos + emphasis).otherwise(pos).alias("_lx_pos_e"),
        F.when(pos < -neg, neg - emphasis).otherwise(neg).alias("_lx_neg_e"))
    s, pos_e, neg_e, neu = F.col("_lx_s"), F.col("_lx_pos_e"), F.col("_lx_neg_e"), F.col("_lx_neu")
    denom = pos_e + F.abs(neg_e) + neu
    empty = F.col(n) == 0
    null = F.col(text).isNull()
    scores = [
        F.when(null, None).when(empty, 0.0).otherwise(s / F.sqrt(s * s + NORMALIZE_ALPHA)),
        F.when(null, None).when(empty, 0.0).otherwise(F.abs(pos_e / denom)),
        F.when(null, None).when(empty, 0.0).otherwise(F.abs(neg_e / denom)),
        F.when(null, None).when(empty, 1.0).otherwise(F.abs(neu / denom)),
    ]
    return out.select(*df.columns, *[c.cast("double").alias(prefix + n) for c, n in zip(scores, SCORE_COLUMNS)])
