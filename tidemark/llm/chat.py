"""Conversations as training text, cut into windows that fit a token budget.

Turns are framed by control strings.  Where a text itself holds a control
string, a backslash goes behind its first character, and one more if there are
some already, so the text can be restored exactly.

Prefix sums of the turns' tokens choose the windows: a window starts and ends at
a turn, a leading system turn is repeated in each, and so are the latest turns
before it, up to the history budget.  Only assistant texts that are new in a
window are under its loss mask, so each is learnt once.  A turn larger than half
of what is left of the budget gets a window of its own.

Everything runs as DataFrame expressions.  Defined results: null texts and roles
count as empty; turns of the same number are ordered by role and text, and
repeated rows stay; an empty table gives no windows; other columns are never
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Control strings less their first character, as patterns: those used here and those of other common templates.
_CONTROL = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]"

#: Tokens of a window, and how many of them may repeat earlier turns.
BUDGET = 1024
HISTORY = 256


def escape(text: Column) -> Column:
    """Break up control strings inside a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", "$1$2")


def token_estimate(text: Column) -> Column:
    """Words, numbers and single signs: close to what subword vocabularies make of prose."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]"))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``loss`` (start and length,
    in characters, of each part to learn) and ``repeated`` (how many turns at the
    window's start were shown before).
    """
    if not 0 <= history < budget:
        raise ValueError("history must be smaller than the budget")
    role = F.coalesce("role", F.lit(""))
    # A line break would end the role early.
    name = F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    framed = turns.select(
        "conv_id", "turn", role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.concat(F.lit(TURN_START), name, F.lit("\n")).alias("head"))
    sized = framed.withColumn("tokens", token_estimate(F.concat("head", "body", F.lit(TURN_END))))

    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy("turn", "role", "body")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("at", F.row_number().over(ordered))
    placed = placed.withColumn("system", (F.col("at") == 1) & (F.col("role") == "system"))
    own = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    placed = placed.withColumn("before", F.coalesce(F.sum(own).over(earlier), F.lit(0)))
    placed = placed.withColumn("half", F.greatest(
        F.lit(1), (budget - history - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(conversation)) / 2))
    placed = placed.withColumn("span", 2 * F.floor(F.col("before") / F.col("half"))
                               + F.when(F.col("tokens") > F.col("half"), 1).otherwise(0))
    placed = placed.withColumn("span", F.when(F.col("system"), F.coalesce(F.lead("span").over(ordered), F.lit(0)))
                               .otherwise(F.col("span")))
    placed = placed.withColumn("opens", F.coalesce(F.lag("span").over(ordered) != F.col("span"), F.lit(True)))

    rows = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "at", "before", "span", "opens", "system", F.concat("head", "body", F.lit(TURN_END)).alias("framed"),
        F.length("head").alias("lead"), F.length("body").alias("length"), (F.col("role") == "assistant").alias("learnt")))).alias("turns"))

    def window(first: Column) -> Column:
        repeats = F.filter("turns", lambda t: (t["at"] < first["at"]) & (t["system"] | (first["before"] - t["before"] <= history)))
        shown = F.concat(repeats, F.filter("turns", lambda t: t["span"] == first["span"]))
        return F.struct(repeats.alias("repeats"), shown.alias("shown"), first["at"].alias("first"))

    windows = rows.select("conv_id", F.posexplode(F.transform(F.filter("turns", lambda t: t["opens"]), window)).alias("window", "w"))
    nothing = F.array().cast("array<struct<start:int,length:int>>")
    loss = F.aggregate(
        "w.shown", F.struct(F.lit(0).alias("end"), nothing.alias("parts")),
        lambda sum_, t: F.struct(
            (sum_["end"] + F.length(t["framed"])).alias("end"),
            F.when(t["learnt"] & (t["at"] >= F.col("w.first")), F.concat(sum_["parts"], F.array(F.struct(
                (sum_["end"] + t["lead"]).alias("start"), t["length"].alias("length"))))).otherwise(sum_["parts"]).alias("parts")),
        lambda sum_: sum_["parts"])
    return windows.select("conv_id", "window", F.array_join(F.transform("w.shown", lambda t: t["framed"]), "").alias("text"),
                          loss.alias("loss"), F.size("w.repeats").alias("repeated"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """The conversations behind formatted windows.

    Returns ``conv_id``, ``turns`` (role and text, each turn once), ``learnt`` (all
    text under the loss masks) and ``formatted_chars``.
    """
    parts = F.slice(F.split("text", r"<\|im_start\|>"), F.col("repeated") + 2, F.length("text") + 1)

    def turn(part: Column) -> Column:
        name = F.substring_index(part, "\n", 1)
        role = unescape(F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))
        body = F.substring(part, F.length(name) + 2, F.length(part) - F.length(name) - 1 - len(TURN_END))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    learnt = F.transform("loss", lambda p: unescape(F.substring(F.col("text"), p["start"] + 1, p["length"])))
    read = windows.select("conv_id", "window", F.transform(parts, turn).alias("turns"), F.array_join(learnt, "").alias("learnt"),
                          F.length("text").cast("long").alias("chars"))
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learnt"))).alias("windows"),
                                        F.sum("chars").alias("formatted_chars"))
    return whole.select("conv_id", F.flatten("windows.turns").alias("turns"),
                        F.array_join("windows.learnt", "").alias("learnt"), "formatted_chars")


def conversation_digests(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text to learn."""
    back = read_conversations(format_conversations(turns, budget, history))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars")
