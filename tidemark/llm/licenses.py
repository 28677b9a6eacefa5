"""Licence notices in documents, found by their rarest words and verified in place.

The templates are short notices.  One pass over the texts turns each document
into an array that holds, for every word, which licence word it is (0 for
none).  From these arrays come the document frequencies of the licence words,
and from those the two rarest words of each template's mandatory key phrase.
Only these are looked up in a document: the places of either word, less its
offset in the template, are intersected, and at each common place the whole key
phrase is checked.  Every place holds all words of its phrase, so none is missed.

Everything runs as DataFrame expressions.  Defined results: a null text counts as
empty; a document without words or notices has no labels, null first and last
places and score 0; repeated rows are kept; long texts are searched whole; other
columns are never read.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: A word is a run of digits, small letters and non-ASCII characters.
WORD = r"[a-z0-9\x80-\x{10FFFF}]+"


@dataclass(frozen=True)
class Template:
    """A notice, its mandatory key phrase, and whether its places are reported."""

    label: str
    notice: str
    key: str
    reported: bool = False

    @property
    def words(self) -> list[str]:
        return self.notice.split()

    @property
    def key_offset(self) -> int:
        """Where the key phrase starts in the notice, in words."""
        words, key = self.words, self.key.split()
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


TEMPLATES = (
    Template("mit", "under the mit license", "under the mit license", reported=True),
    Template("apache-2", "apache license version 2", "apache license version 2", reported=True),
    Template("cc-by-nc", "cc by nc", "cc by nc", reported=True),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
)


def license_words(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id`` and ``codes``: for each word of the text its position in ``vocabulary``, from 1, else 0."""
    text = F.coalesce("text", F.lit(""))
    # Only A-Z are to be lowered.  F.lower is faster, and differs only where one of these signs becomes an ASCII letter.
    lowered = (F.when(text.contains("\u212A") | text.contains("\u0130"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
               .otherwise(F.lower(text)))
    known = F.array(*map(F.lit, vocabulary))
    return documents.select("doc_id", F.transform(
        F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)),
        lambda word: F.when(word.isin(vocabulary), F.array_position(known, word)).otherwise(0).cast("short")).alias("codes"))


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``notices``: an array of label, place (first word of the key phrase), share and reported."""
    vocabulary = sorted({word for t in templates for word in t.words})
    code = {word: i for i, word in enumerate(vocabulary, 1)}
    coded = stored(license_words(documents, vocabulary), "license-words")
    present = coded.select(F.explode(F.array_distinct(F.filter("codes", lambda c: c > 0))).alias("code"))
    frequency = {r["code"]: r["count"] for r in present.groupBy("code").count().collect()}  # one row per licence word
    total = coded.count()
    idf = {word: math.log((total + 1) / (frequency.get(code[word], 0) + 1)) + 1e-6 for word in vocabulary}

    rare = {t: sorted(range(len(t.key.split())), key=lambda i: (-idf[t.key.split()[i]], i))[:2] for t in templates}
    looked_up = sorted({code[t.key.split()[i]] for t, places in rare.items() for i in places})
    # A hit is one number: the word's place above the lowest 16 bits, its code in them.
    hits = F.array_compact(F.transform("codes", lambda c, i: F.when(c.isin(looked_up), F.shiftleft(i.cast("long"), 16) + c)))

    def notices(t: Template) -> str:
        """SQL that lists a template's notices in a document."""
        key = t.key.split()

        def starts(offset: int) -> str:
            return (f"transform(filter(hits, hit -> (hit & 65535) = {code[key[offset]]}),"
                    f" hit -> int(shiftright(hit, 16)) - {offset})")

        def holds(offset: int, word: str) -> str:
            return f"coalesce(get(codes, start + {offset}) = {code[word]}, false)"

        places = starts(rare[t][0])
        for offset in rare[t][1:]:
            places = f"array_intersect({places}, {starts(offset)})"
        verified = " AND ".join(holds(i, word) for i, word in enumerate(key))
        share = " + ".join(f"if({holds(i - t.key_offset, word)}, {idf[word]:.9f}D, 0D)" for i, word in enumerate(t.words))
        return (f"transform(filter({places}, start -> {verified}), start -> named_struct('label', '{t.label}', 'place',"
                f" bigint(start), 'share', ({share}) / {sum(idf[word] for word in t.words):.9f}D, 'reported', {t.reported}))")

    found = coded.select("doc_id", "codes", hits.alias("hits"))
    return found.select("doc_id", F.size("codes").cast("long").alias("n_words"),
                        F.when(F.size("hits") > 0, F.expr(f"concat({', '.join(map(notices, templates))})")).alias("notices"))


def document_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document and the places of the reported phrases."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    reported = F.filter("notices", lambda n: n["reported"])

    def labels(of: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ","), F.lit(""))

    return found.select(
        "doc_id", "n_words", F.when(F.col("notices").isNotNull(), F.size(reported)).otherwise(0).cast("long").alias("n_base"),
        F.array_min(F.transform(reported, lambda n: n["place"])).alias("first_word"),
        F.array_max(F.transform(reported, lambda n: n["place"])).alias("last_word"),
        labels(reported).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.least(F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)), F.lit(1.0)).alias("score"))
