"""Benchmark items that leaked into documents, with up to a fifth of their characters edited.

Texts are compared as characters, in lower case with single spaces, so scripts
without spaces are searched like others.  A random walk steps through a text: at
each step it reads the character it stands on, and whether it then moves on is a
fixed random bit of that step and character (the CGK embedding).  Two walks that an
edit has put out of step tend to fall into step again, so texts a few edits
apart give sequences that differ in few positions.  A random sample of those positions is
a key; texts alike share keys in some of several repetitions.

With a fifth of the characters edited, one walk through a whole item would mostly
be out of step.  So short walks start at every character of the items and of the
documents.  An item-sized window of a document shares keys with an item, at about the
same distance from its start and from more than one part of it, before it is
compared with the item's pieces and then verified by its exact edit distance.  At
least 90 % of leaks are to be found with a fifth of the characters edited, at random or
evenly spread; if every edit is a deletion, or every one a replacement, and every
fifth character has one, it is a little less.

The search runs within each document, so nothing is shuffled.  Items go to the
executors in blocks of bounded size, one after the other; the results of each
block are stored before the next, if there are several.
Defined results: null and empty texts and items leak nothing; equal items are
found each under its own id; repeated documents are each reported; other columns
are never read.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, texts

#: Edits allowed for each character of an item.
MAX_EDITS = 0.2
#: Repetitions of the search, each with its own random walks and samples.
REPEATS = 6
#: Steps of a walk, and how many of them are sampled for a key.  A step moves on half the time, so a walk
#: covers about half as many characters; an item is searched by the first walk that covers at most a third of it, or by the last.
WALKS = ((26, 15), (14, 10), (8, 7))
#: The keys that a window shares with an item must lie this part of the item apart before it is verified.
SPREAD = 1 / 16
#: Characters of the pieces by which windows are compared before whole items are; one piece fits a machine word.
PIECE = 64
#: Characters of text that are searched at once, and pairs of equal keys that are counted at once.
BATCH_CHARS = 1 << 18
BATCH_PAIRS = 1 << 21
#: Walks that are followed at once.
WALKS_AT_ONCE = 1 << 15
#: Characters of benchmark text that go to the executors at once.
BLOCK_CHARS = 4_000_000


def edit_distance_within(item: str, text: str) -> int:
    """The fewest edits that turn ``item`` into some part of ``text``."""
    full, high = (1 << len(item)) - 1, 1 << len(item) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        diagonal = ((same & up) + up ^ up) | same
        rise, fall = (down | ~(diagonal | up)) & full, up & diagonal
        if rise & high:
            score += 1
        elif fall & high:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(vertical | rise)) & full, rise & vertical & full
    return best


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Random-looking 32-bit numbers, the same for equal values and seeds."""
    values = values * np.uint32(seed | 1)
    for shift, factor in ((15, 0x2C1B3C6D), (12, 0x297A2D39), (15, 1)):
        values ^= values >> np.uint32(shift)
        values *= np.uint32(factor)
    return values


def walk_keys(points: np.ndarray, steps: int, samples: int, repeat: int) -> np.ndarray:
    """The key of the walk from each character on.

    What a walk reads after a step depends only on the step and the place, so all walks are
    followed together, from their last step to their first; as many at once as the processor keeps at hand.
    """
    keys = np.empty(len(points), np.uint32)
    for start in range(0, len(points), WALKS_AT_ONCE):
        end = start + WALKS_AT_ONCE
        keys[start:end] = _walk_keys(points[start:end + steps], steps, samples, repeat)[:WALKS_AT_ONCE]
    return keys


def _walk_keys(points: np.ndarray, steps: int, samples: int, repeat: int) -> np.ndarray:
    rnd = random.Random(f"{repeat} {steps}")
    moves = _mixed(points, rnd.getrandbits(32)).view(np.int32)
    sampled = {rnd.randrange(steps * i // samples, steps * (i + 1) // samples) for i in range(samples)}
    codes = points * np.uint32(0x9E3779B1) + np.uint32(1)
    keys = np.zeros(len(points) + 1, np.uint32)
    here, ahead = keys[:-1], keys[1:]
    move, other = np.empty_like(moves), np.empty_like(codes)
    moving = move.view(np.uint32)
    for step in reversed(range(steps)):
        # The step's bit, spread over the whole number.
        np.left_shift(moves, np.int32(31 - step), out=move)
        np.right_shift(move, np.int32(31), out=move)
        np.bitwise_xor(here, ahead, out=other)
        other &= moving
        here ^= other
        if step in sampled:
            here *= np.uint32(0x85EBCA6B)
            here += codes
    return _mixed(here, 1)


class _Keys:
    """The keys of one repetition of all items that are searched by the same kind of walk."""

    def __init__(self, items: list[tuple[int, str]], steps: int, samples: int, repeat: int) -> None:
        self.walk = steps, samples, repeat
        found = []
        for item, text in items:
            # A key that depends on what follows the item says nothing about its place in a document.
            one, other = (walk_keys(_points(text + end * steps), *self.walk)[:len(text)] for end in "\0\1")
            at = np.flatnonzero(one == other)
            found.append((np.full(len(at), item), at, one[at]))
        item, at, keys = map(np.concatenate, zip(*found))
        order = np.argsort(keys, kind="stable")
        self.items, self.offsets = item[order], at[order]
        self.keys, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint32(10)] = True

    def pairs(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Items that share keys with a text, with the places of the keys in the item and in the text; some at a time."""
        keys = walk_keys(points, *self.walk)
        at = np.flatnonzero(self.seen[keys >> np.uint32(10)])
        known = np.searchsorted(self.keys, keys[at])
        known[known == len(self.keys)] = 0
        equal = self.keys[known] == keys[at] if len(at) else np.zeros(0, bool)
        at, known = at[equal], known[equal]
        cuts = np.flatnonzero(np.diff(np.cumsum(self.count[known]) // BATCH_PAIRS)) + 1
        for places, keys in zip(np.split(at, cuts), np.split(known, cuts)):
            n = self.count[keys]
            index = np.arange(n.sum()) + np.repeat(self.first[keys] - np.cumsum(n) + n, n)
            yield self.items[index], self.offsets[index], np.repeat(places, n)


class _Pieces:
    """All items cut into pieces, to compare many windows with them at once.

    If an item has few enough edits, so has one of its pieces for its length; a
    window where none has holds no leak.
    """

    def __init__(self, items: list[str], max_edits: float) -> None:
        counts = [-(-len(t) // PIECE) for t in items]
        self.count, self.first = np.array(counts, np.int64), np.cumsum([0, *counts])[:-1]
        cuts = [(t, len(t) * i // n, len(t) * (i + 1) // n) for t, n in zip(items, counts) for i in range(n)]
        self.offset, ends = (np.array([c[i] for c in cuts], np.int64) for i in (1, 2))
        self.size = ends - self.offset
        self.edits = (max_edits * self.size + 1e-9).astype(np.int64)
        # Where each character stands in each piece; characters that share a number only let more windows pass.
        self.places = np.zeros((len(cuts), 64), np.uint64)
        for piece, (text, start, end) in enumerate(cuts):
            numbers = _small(_points(text[start:end]))
            np.bitwise_or.at(self.places[piece], numbers, np.uint64(1) << np.arange(end - start, dtype=np.uint64))

    def near(self, points: np.ndarray, items: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Which windows hold a piece of their item with few enough edits; an item may start up to ``widths`` after ``starts``."""
        window = np.repeat(np.arange(len(items)), self.count[items])
        piece = np.arange(len(window)) + np.repeat(self.first[items] - np.cumsum(self.count[items]) + self.count[items], self.count[items])
        length = widths[window] + self.size[piece]
        order = np.argsort(-length)  # the windows still being read are always the first ones
        window, piece, length = window[order], piece[order], length[order]
        at, rows, top = starts[window] + self.offset[piece], piece * 64, (self.size[piece] - 1).astype(np.uint64)
        # Windows may reach beyond the text: its first and last character then stand for what is missing.
        before, after = max(-at.min(initial=0), 0), max((at + length).max(initial=0) - len(points), 0)
        numbers, places = np.pad(_small(points), (before, after), mode="edge"), self.places.ravel()
        at += before
        one = np.uint64(1)
        up, down = np.full(len(piece), ~np.uint64(0)), np.zeros(len(piece), np.uint64)
        score = self.size[piece].copy()
        best = score.copy()
        reading = np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left")
        for step, n in enumerate(reading.tolist()):
            u, d = up[:n], down[:n]
            same = places[rows[:n] + numbers[step:][at[:n]]]
            diagonal = ((same & u) + u ^ u) | same
            rise, fall = d | ~(diagonal | u), u & diagonal
            score[:n] += (rise >> top[:n] & one).view(np.int64) - (fall >> top[:n] & one).view(np.int64)
            np.minimum(best[:n], score[:n], out=best[:n])
            rise, fall, same = rise << one, fall << one, same | d
            up[:n], down[:n] = fall | ~(same | rise), rise & same
        near = np.zeros(len(items), bool)
        near[window[best <= self.edits[piece]]] = True
        return near


def _small(points: np.ndarray) -> np.ndarray:
    """Each character as a number below 64."""
    return (_mixed(points, 3) >> np.uint32(26)).astype(np.int64)


class LeakFinder:
    """Finds items in texts; holds the items' keys."""

    def __init__(self, items: tuple[tuple[int | None, str], ...], max_edits: float) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.texts = [" ".join(text.lower().split()) for _, text in items]
        self.edits = np.array([int(max_edits * len(t)) for t in self.texts], np.int64)
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.pieces = _Pieces(self.texts, max_edits)
        # Items so short that they allow no edits are looked up as they are.
        self.exact = [i for i, t in enumerate(self.texts) if t and not self.edits[i]]
        walked: dict[tuple[int, int], list[tuple[int, str]]] = {}
        for i, text in enumerate(self.texts):
            if self.edits[i]:
                walk = next((w for w in WALKS if 3 * w[0] // 2 <= len(text)), WALKS[-1])
                walked.setdefault(walk, []).append((i, text))
        self.keys = [_Keys(found, *walk, repeat) for walk, found in walked.items() for repeat in range(REPEATS)]

    def find(self, batch: Iterable[str]) -> Iterator[list[tuple[int | None, int]]]:
        """For each text the id and number of edits of each item in it; texts are searched some at a time."""
        waiting, size = [], 0
        for text in batch:
            waiting.append(" ".join(text.lower().split()))
            size += len(waiting[-1])
            if size >= BATCH_CHARS:
                yield from self._find(waiting)
                waiting, size = [], 0
        yield from self._find(waiting)

    def _find(self, docs: list[str]) -> Iterator[list[tuple[int | None, int]]]:
        points = _points("\n".join([*docs, ""]))  # no item holds a line break
        bounds = np.cumsum([0, *(len(d) + 1 for d in docs)])
        fewest: list[dict[int, int]] = [{i: 0 for i in self.exact if self.texts[i] in d} for d in docs]
        items, starts = self._windows(points)
        near = self.pieces.near(points, items, starts, 3 * self.edits[items] + 3)
        for item, start in zip(items[near].tolist(), starts[near].tolist()):
            wanted, edits = self.texts[item], int(self.edits[item])
            end = start + len(wanted) + 4 * edits + 3
            first, last = np.searchsorted(bounds, [max(start, 0), min(end, len(points) - 1)], side="right") - 1
            for doc in range(first, min(last + 1, len(docs))):
                if fewest[doc].get(item) != 0:
                    part = docs[doc][max(start - int(bounds[doc]), 0):max(end - int(bounds[doc]), 0)]
                    found = 0 if wanted in docs[doc] else edit_distance_within(wanted, part)
                    if found <= edits:
                        fewest[doc][item] = min(found, fewest[doc].get(item, found))
        for found in fewest:
            yield [(self.ids[item], edits) for item, edits in sorted(found.items())]

    def _windows(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and the first place in the text where each may start, of the windows that share enough keys with them."""
        found, firsts, lasts = ([np.zeros(0, np.int64)] for _ in range(3))
        for keys in self.keys:
            for items, offsets, places in keys.pairs(points):
                # Strips are as wide as the starts of one leak can lie apart, so two neighbours hold them all.
                strips = items << 40 | (places - offsets) // (self.edits[items] + 1) + (1 << 20)
                for part, values in zip((found, firsts, lasts), _extent(strips, offsets, offsets)):
                    part.append(values)
        strips, first, last = _extent(*map(np.concatenate, (found, firsts, lasts)))
        beside = np.flatnonzero(np.diff(strips) == 1)
        low, high = first.copy(), last.copy()
        low[beside] = np.minimum(first[beside], first[beside + 1])
        high[beside] = np.maximum(last[beside], last[beside + 1])
        enough = high - low >= SPREAD * self.sizes[strips >> 40]
        enough[1:] &= ~(enough[:-1] & (np.diff(strips) == 1) & (low[1:] >= low[:-1]) & (high[1:] <= high[:-1]))
        items, strips = strips[enough] >> 40, (strips[enough] & (1 << 40) - 1) - (1 << 20)
        return items, (strips - 1) * (self.edits[items] + 1)


def _extent(strips: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each strip once, with the smallest and the largest of its values."""
    order = np.argsort(strips)
    strips = strips[order]
    starts = np.flatnonzero(np.diff(strips, prepend=-1))
    if not len(starts):
        return strips, first, last
    return strips[starts], np.minimum.reduceat(first[order], starts), np.maximum.reduceat(last[order], starts)


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int | None, str], ...], max_edits: float) -> LeakFinder:
    return LeakFinder(items, max_edits)


def leaks_of(text: Column, items: tuple[tuple[int | None, str], ...], max_edits: float = MAX_EDITS) -> Column:
    """The items that a text holds, as an array of ``item_id`` and ``edits``."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))

    @F.arrow_udf("array<struct<item_id:bigint,edits:bigint>>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _finder(items, max_edits)
        for batch in batches:
            yield pa.array([[{"item_id": i, "edits": e} for i, e in found] for found in finder.find(texts(batch))], kind)

    return leaks(text)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int | None, str], ...]]:
    """The benchmark's ``item_id`` and ``text`` in blocks of about ``BLOCK_CHARS`` characters; one block at least."""
    block, size = [], 0
    for row in benchmark.where(F.trim("text") != "").select("item_id", "text").distinct().toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield tuple(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Every document's ``doc_id`` with each ``item_id`` it holds and the number of ``edits``."""
    found: DataFrame | None = None
    for block in item_blocks(benchmark):
        leaks = documents.select("doc_id", F.explode(leaks_of(F.col("text"), block, max_edits)).alias("leak"))
        part = leaks.select("doc_id", "leak.item_id", "leak.edits")
        found = part if found is None else stored(found, "leaks").union(stored(part, "leaks"))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents that hold no item, with all their columns."""
    kept = None
    for block in item_blocks(benchmark):
        kept = (documents if kept is None else stored(kept, "unleaked")).where(F.size(leaks_of(F.col("text"), block, max_edits)) == 0)
    return kept


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
