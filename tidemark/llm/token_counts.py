"""Token counts of texts under a word-level byte-pair vocabulary, without producing tokens.

A word starts as its bytes; the lowest-rank adjacent pair is merged until none
is left.  Each merge makes one token fewer, so a word's count is its number of
bytes minus its number of merges, and no token id is ever looked up.

The rules (normalisation, word pattern, merges, special strings) are read from
the tokenizer's JSON file.  Defined results: a null or empty text has 0 tokens;
a special string inside a text is one token; long texts are counted whole;
other columns are never read.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import texts
from tidemark.llm.merges import Memo, merge_pairs, merge_table

TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents with more tokens don't fit the context of the model to be trained.
TOKEN_LIMIT = 2048


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class TokenCounter:
    """Counts tokens by the rules of a tokenizer's JSON file, given as text."""

    def __init__(self, rules: str) -> None:
        spec = json.loads(rules)
        kinds = {n["type"] for n in spec["normalizer"]["normalizers"]}
        self.compose, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special) or r"(?!)")
        suffix = spec["model"]["end_of_word_suffix"] or ""
        number = defaultdict(count().__next__)  # any number for each symbol, as only merges are counted
        self.merges = merge_table((number[a], number[b], rank, number[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"]))
        self.inner = [number[symbol] for symbol in byte_symbols()]
        self.last = [number[symbol + suffix] for symbol in byte_symbols()]
        self.counts = Memo(self.word_tokens)

    def word_tokens(self, word: str) -> int:
        *inner, last = word.encode("utf-8", "replace")
        return len(merge_pairs([*map(self.inner.__getitem__, inner), self.last[last]], self.merges))

    def count(self, text: str) -> int:
        total = 0
        at = 0
        for special in self.special.finditer(text):
            total += 1 + self._plain(text[at:special.start()])
            at = special.end()
        return total + self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> int:
        if self.compose:
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            text = text.replace("Σ", "σ").lower()  # a capital sigma has one lower form here, also at a word's end
        return sum(map(self.counts.__getitem__, self.words.findall(text)))


@lru_cache(maxsize=1)
def _counter(rules: str) -> TokenCounter:
    """One counter for each worker process, so that tasks share the words it has counted."""
    return TokenCounter(rules)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text.  The file is read once, where the job is started."""
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = file.read()

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(rules)
        for batch in batches:
            yield pa.array(np.fromiter(map(counter.count, texts(batch)), np.int64, len(batch)))

    return count_tokens(text)


def document_tokens_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the token limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
