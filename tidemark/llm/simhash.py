"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Two fingerprints link if at most ``max_bits`` bits differ.

To find links without comparing all pairs, the 64 bits are cut into three
blocks.  Of at most five differing bits, one block holds at most one.  For each
block a covering code supplies anchor points: every block value has an anchor
within one bit.  A fingerprint is copied to all anchors within the covering
radius plus that one bit, two bits in all, so two fingerprints that link meet at
an anchor, where they are compared exactly.  The code is the perfect
(15, 11) Hamming code for the lower 15 bits of a block and all values of its
remaining bits.

Equal fingerprints are folded first, so thousands of exact copies cost as much
as one.  Links found at an anchor are reduced to one per fingerprint before they
leave the task, and an anchor with very many fingerprints is split into cells
that together still hold every pair.

Defined results: a null text counts as empty; texts without words have
fingerprint zero and link like any other; repeated rows are kept; a component's
id is its smallest non-null ``doc_id``; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, texts
from tidemark.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Fingerprints at one anchor beyond which it is split into cells.
CELL_ROWS = 50_000

#: First bit of each block and the number of its bits above the lowest 15.
BLOCKS = ((0, 6), (21, 6), (42, 7))
#: Groups up to this size are compared together, larger ones one by one.
SMALL_GROUP = 64


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number; words end at ASCII white space, A-Z count as a-z."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed number."""

    @F.arrow_udf("bigint")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in texts(column)], np.uint64).view(np.int64))

    return fingerprints(text)


def _nearby_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit word: its codewords within two bits (the nearest first, -1 for none), and whether it is one."""
    words = np.arange(1 << 15)
    check = np.zeros(1 << 15, np.int64)
    for i in range(15):
        check ^= np.where(words >> i & 1, i + 1, 0)
    flips = np.full((16, 8), -1)
    flips[0, 0] = 0
    for s in range(1, 16):
        pairs = [1 << i - 1 | 1 << (i ^ s) - 1 for i in range(1, 16) if i < i ^ s]
        flips[s] = [1 << s - 1, *pairs]
    near = np.where(flips[check] >= 0, words[:, None] ^ flips[check], -1)
    return near, check == 0


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, position in ``bits``) pairs of unsigned fingerprints."""
    near, is_codeword = _nearby_codewords()
    keys, owners = [], []

    def add(rows: np.ndarray, block: int, high: np.ndarray, low: np.ndarray) -> None:
        keys.append(block << 22 | high << 15 | low)
        owners.append(rows)

    for block, (first, extra) in enumerate(BLOCKS):
        value = (bits >> np.uint64(first)).astype(np.int64) & (1 << 15 + extra) - 1
        low, high = value & 0x7FFF, value >> 15
        rows = np.arange(len(bits))
        exact, inexact = rows[is_codeword[low]], rows[~is_codeword[low]]
        for flip in [0, *(1 << i for i in range(extra))]:
            add(rows, block, high ^ flip, near[low, 0])
        for flip in (1 << i | 1 << j for i in range(extra) for j in range(i)):
            add(exact, block, high[exact] ^ flip, low[exact])
        for k in range(1, 8):
            add(inexact, block, high[inexact], near[low[inexact], k])
    return np.concatenate(keys), np.concatenate(owners)


def _to_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch["bits"].to_numpy()
        keys, owners = anchors(bits.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[owners])], ["anchor", "bits"])


def star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b reduced to one link per node, to the smallest node of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, root):
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = after


def _grow(bits: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of one large group.  What has been reached is not compared again, so dense groups take few comparisons."""
    found = []
    while len(bits) > 1:
        root, front, bits = bits[0], bits[:1], bits[1:]
        while len(front) and len(bits):
            close = (np.bitwise_count(front[:SMALL_GROUP, None] ^ bits) <= max_bits).any(axis=0)
            reached, bits = bits[close], bits[~close]
            found.append((reached, np.full(len(reached), root)))
            front = np.concatenate([front[SMALL_GROUP:], reached])
    return found


def group_links(groups: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between unsigned fingerprints of the same group, one per linked fingerprint; ``groups`` is sorted."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    found = [(bits[:0], bits[:0])]
    for i in np.flatnonzero(sizes > SMALL_GROUP):
        found += _grow(bits[starts[i]:starts[i] + sizes[i]], max_bits)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    groups, bits = groups[small], bits[small]
    for step in range(1, SMALL_GROUP):
        same = np.flatnonzero(groups[step:] == groups[:-step])
        if not len(same):
            break
        same = same[np.bitwise_count(bits[same] ^ bits[same + step]) <= max_bits]
        found.append((bits[same], bits[same + step]))
    return star(*map(np.concatenate, zip(*found)))


def links(distinct_bits: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints with at most ``max_bits`` differing bits, directly or in steps."""
    if not 0 <= max_bits <= 5:
        raise ValueError("three blocks find links of at most 5 differing bits")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = bits = np.zeros(0, np.int64)
        for batch in batches:
            group = np.concatenate([group, batch["cell"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy()])
            whole = np.searchsorted(group, group[-1]) if len(group) else 0  # the last group may go on
            yield linked(group[:whole], bits[:whole])
            group, bits = group[whole:], bits[whole:]
        yield linked(group, bits)

    def linked(group: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        a, b = group_links(group, bits.view(np.uint64), max_bits) if len(group) else (bits, bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    anchored = distinct_bits.select("bits").mapInArrow(_to_anchors, "anchor bigint, bits bigint")
    # An anchor of n parts becomes n (n + 1) / 2 cells; each fingerprint goes to the n cells of its part.
    crowded = (anchored.groupBy("anchor").count().where(F.col("count") > cell_rows)
               .select("anchor", F.ceil(F.col("count") / cell_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    cells = (anchored.join(crowded, "anchor", "left")
             .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0)))
                                            .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .select(F.when(F.col("parts").isNull(), F.col("anchor"))
                     .otherwise(F.xxhash64("anchor", F.least(part, "other"), F.greatest(part, "other"))).alias("cell"), "bits"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def _rooted(marked: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once, as ``bits``, with its smallest ``first_id`` and the ``root`` fingerprint of its component."""
    first = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(first, max_bits))
    return (first.join(roots, first["bits"] == roots["node"], "left")
            .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row: rows with the same component are near copies."""
    marked = stored(documents.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("bits")), "fingerprints")
    rooted = _rooted(marked, max_bits)
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(component, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of each component: that with the smallest ``doc_id``, null last; ties go by fingerprint, then by text.

    Rows are told apart by their fingerprints, never by ``doc_id``, which may be
    null or repeated.  Equal fingerprints are folded before they are shuffled.
    """
    bits = fingerprint_of(F.col("text"), shingle_words).alias("bits")
    rooted = _rooted(stored(documents.select("doc_id", bits), "fingerprints"), max_bits)
    kept = rooted.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "bits")).alias("least")).select("least.bits")
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    rows = documents.select(bits, F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.struct("doc_id", "text", *others).alias("row")).alias("ranked"))
    folded = rows.groupBy("bits").agg(F.min("ranked").alias("least"))
    return folded.join(kept, "bits", "left_semi").select("least.row.*").select(documents.columns)


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
