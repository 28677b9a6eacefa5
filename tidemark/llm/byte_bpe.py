"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens.  Most are entries of the vocabulary as they
stand: a minimal perfect hash finds them in one probe.  The others are merged
from their bytes, lowest rank first, with a heap over a linked list.

Defined results: a null or empty text has no ids and decodes to no bytes;
special strings are ordinary text; long texts are encoded whole; decoding gives
back the text's UTF-8 bytes; other columns are never read.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import tee

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import over_batches, small_batches, texts
from tidemark.llm.merges import Memo, merge_pairs, merge_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are cut into pre-tokens: English contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LOOKUPS: dict[str, Memo] = {}


class PerfectHash:
    """A minimal perfect hash: n byte strings in n slots, each found with one probe.

    Keys fall into small buckets.  For each bucket, the largest first, a seed is
    sought that sends all its keys to free slots; single keys then take the
    slots left over.
    """

    def __init__(self, ids: dict[bytes, int]) -> None:
        n = len(ids)
        self.seeds = [0] * (n // 4 + 1)
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        buckets: dict[int, list[bytes]] = {}
        for key in ids:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % len(self.seeds), []).append(key)
        free = np.ones(n, bool)
        for bucket, keys in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(keys) == 1:
                slot = int(free.argmax())
                self.seeds[bucket], slots = -1 - slot, [slot]
            else:
                hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
                tried, fits = 0, np.zeros(8, bool)
                while not fits.any():
                    seeds = np.arange(tried, tried := 4 * tried + 8, dtype=np.uint64)
                    table = self._slots(hashes, seeds[:, None], n)
                    fits = free[table].all(axis=1) & (np.diff(np.sort(table, axis=1), axis=1) > 0).all(axis=1)
                row = int(fits.argmax())
                self.seeds[bucket], slots = int(seeds[row]), table[row].tolist()
            for key, slot in zip(keys, slots):
                free[slot] = False
                self.keys[slot], self.values[slot] = key, ids[key]

    @staticmethod
    def _slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
        mixed = (hashes ^ seeds * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(n)).astype(np.int64)

    def get(self, key: bytes) -> int | None:
        hashed = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[hashed % len(self.seeds)]
        if seed < 0:
            slot = -1 - seed
        else:
            mixed = (hashed ^ seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
            slot = (mixed >> 32) % len(self.keys)
        return self.values[slot] if self.keys[slot] == key else None


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.lookup = PerfectHash(ranks)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.digest = xxhash.xxh3_128_hexdigest(b"".join(b"%s %d\n" % item for item in ranks.items()))

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a file of lines ``base64-of-bytes rank``."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    def merges(self) -> dict[int, int]:
        """Every way to join two entries into a third; an entry's id is its rank."""
        ids = dict(zip(self.lookup.keys, self.lookup.values))
        return merge_table((ids[token[:cut]], ids[token[cut:]], rank, rank) for token, rank in ids.items()
                           for cut in range(1, len(token)) if token[:cut] in ids and token[cut:] in ids)

    def piece_ids(self, piece: str, merges: dict[int, int]) -> list[int]:
        """Ids of one pre-token: its own if it is an entry, else those its bytes merge to."""
        data = piece.encode("utf-8", "replace")
        known = self.lookup.get(data)
        return merge_pairs([self.byte_ids[b] for b in data], merges) if known is None else [known]

    def piece_lookup(self) -> Memo:
        """Ids of pre-tokens as bytes of 32-bit numbers; those met before in a task are remembered."""
        if self.digest not in _LOOKUPS:
            _LOOKUPS.clear()
            merges = self.merges()
            _LOOKUPS[self.digest] = Memo(lambda piece: array("i", self.piece_ids(piece, merges)).tobytes(), most_bytes=1 << 26)
        return _LOOKUPS[self.digest]

    def text_ids(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """The ids of each text, batch by batch."""
        pieces, ids_of = regex.compile(PATTERN), self.piece_lookup()
        try:
            for batch in small_batches(batches):
                ids = [b"".join(map(ids_of.__getitem__, pieces.findall(text))) for text in texts(batch)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        finally:
            ids_of.forget()

    def id_bytes(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """The bytes of each row of ids, batch by batch."""
        token = dict(zip(self.lookup.values, self.lookup.keys))
        for batch in small_batches(batches):
            yield pa.array([b"".join(map(token.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ())) for row in batch], pa.binary())

    def encode(self, text: Column) -> Column:
        """The token ids of a text as ``array<int>``."""
        return F.arrow_udf(over_batches(self.text_ids), "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        return F.arrow_udf(over_batches(self.id_bytes), "binary")(ids)

    def round_trip(self, text: Column) -> Column:
        """A text's ``ids`` and the bytes ``decoded`` from them, in one pass through Python."""

        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoded, to_decode = tee(self.text_ids(batches))
            for ids, decoded in zip(encoded, self.id_bytes(to_decode)):
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return F.arrow_udf(over_batches(both), "struct<ids:array<int>,decoded:binary>")(text)


def encode_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return encoded_digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_dir)


def encoded_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode whole texts, decode the ids again, and digest both."""
    coder = ByteBpe.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    both = documents.select("doc_id", coder.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
