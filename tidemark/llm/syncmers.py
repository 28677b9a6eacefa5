"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer if its smallest s-mer, by hash, is its
first or its last.  That depends on nothing around it, so two texts pick the
same anchors wherever they agree.  The fingerprint lists the anchors in order,
each as eight hexadecimal digits that mix its hash with its distance from the
anchor before.  Likeness is the share of anchors that two fingerprints have in
common, each at the same distance from its neighbour.

A short text may hold no closed syncmer; its k-mer with the smallest hash then
stands in, so every text but the empty one has an anchor.  Texts that agree on
fewer characters in a row than a k-mer has share none.

Defined results: a null text counts as empty; an empty text has an empty
fingerprint, which is like another empty one (1) and unlike any other (0); a
text shorter than a k-mer is one anchor; equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches, texts

#: Characters of a k-mer and of the s-mers inside it; both are built by doubling or sums of such.
KMER, SMER = 16, 4

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` characters, from hashes of runs of powers of two."""
    power, size, done, total = points * _MIX, 1, 0, None
    while length:
        if length & 1:
            ahead = power[done:]
            total = ahead if total is None else (total[:len(ahead)] * np.uint64(0xD6E8FEB86659FD93) ^ ahead[:len(total)]) * _MIX
            done += size
        length >>= 1
        if length:
            mixed = (power[:-size] ^ power[:-size] >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + power[size:]
            power, size = mixed * _MIX, 2 * size
    return total ^ total >> np.uint64(32)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places (in characters) and hashes of a text's closed syncmers, or of its k-mer with the smallest hash if it has none."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(points) < KMER:
        return np.zeros(min(len(points), 1), np.int64), _hashes(points, len(points)) if len(points) else points
    inner, width = _hashes(points, SMER), KMER - SMER + 1
    least = _window_minima(inner, width)
    places = np.flatnonzero((inner[:len(least)] == least) | (inner[width - 1:] == least))
    hashes = _hashes(points, KMER)
    if not len(places):
        places = hashes.argmin(keepdims=True)
    return places, hashes[places]


def fingerprint(text: str) -> str:
    places, hashes = anchors(text)
    codes = (hashes + np.diff(places, prepend=places[:1]).astype(np.uint64)) * _MIX >> np.uint64(32)
    return codes.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Twice the common anchors over all anchors, repeats counted."""
    if a == b:
        return 1.0
    codes = np.frombuffer(bytes.fromhex(a + b), ">u4")
    values, index = np.unique(codes, return_inverse=True)
    split = len(a) // 8
    common = np.minimum(np.bincount(index[:split], minlength=len(values)), np.bincount(index[split:], minlength=len(values)))
    return float(2 * common.sum() / len(codes))


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.arrow_udf("string")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in texts(column)], pa.string())

    return fingerprints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """The likeness, from 0 to 1, of two fingerprint columns."""

    @F.arrow_udf("double")
    def likenesses(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x, y) for x, y in zip(texts(a), texts(b))], pa.float64())

    return likenesses(a, b)


def compared(text: Column, *others: Column) -> Column:
    """An array of ``fingerprint`` and ``likeness`` to the first text, of each text; the first comes first.

    Fingerprints are compared where they are made and leave in small batches, so
    this takes less memory than :func:`likeness_of` over new fingerprints.
    """
    kind = pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))

    @F.arrow_udf("array<struct<fingerprint:string,likeness:double>>")
    def comparisons(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small_batches(batches):
            rows = ([fingerprint(t) for t in texts(row.values)] for row in batch)
            yield pa.array([[{"fingerprint": f, "likeness": likeness(row[0], f)} for f in row] for row in rows], kind)

    return comparisons(F.array(text, *others))
