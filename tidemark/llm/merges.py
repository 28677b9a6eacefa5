"""Byte-pair merging of one word with a heap over a linked list."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from sys import getsizeof

#: Symbols are numbers of this many bits, so that a pair of them is one number too.
BITS = 20
_SYMBOL = (1 << BITS) - 1
_EMPTY = getsizeof(b"")


def merge_table(merges: Iterable[tuple[int, int, int, int]]) -> dict[int, int]:
    """Merges ``(left, right, rank, joined)`` as a table from pairs to ranks and joined symbols."""
    return {left << BITS | right: rank << BITS | joined for left, right, rank, joined in merges}


def merge_pairs(symbols: list[int], table: dict[int, int]) -> list[int]:
    """Join adjacent symbols, always the pair of lowest rank and of those the leftmost, until no pair can join.

    Takes n log n steps for n symbols, however long the word.
    """
    join_of, n = table.get, len(symbols)
    width = n.bit_length()
    place = (1 << width) - 1
    joins = [join_of(a << BITS | b, -1) for a, b in pairwise(symbols)]
    heap = [join << width | i for i, join in enumerate(joins) if join >= 0]  # one number orders by rank, then by place
    if not heap:
        return symbols
    heapify(heap)
    symbols = symbols.copy()
    joins.append(-1)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    while heap:
        lowest = heappop(heap)
        i = lowest & place
        join = lowest >> width
        if joins[i] != join:
            continue  # one of the two has been merged meanwhile
        joined = symbols[i] = join & _SYMBOL
        j = after[i]
        symbols[j] = joins[j] = -1
        j = after[i] = after[j]
        before[j] = i
        if j < n:
            join = joins[i] = join_of(joined << BITS | symbols[j], -1)
            if join >= 0:
                heappush(heap, join << width | i)
        else:
            joins[i] = -1
        j = before[i]
        if j >= 0:
            join = joins[j] = join_of(symbols[j] << BITS | joined, -1)
            if join >= 0:
                heappush(heap, join << width | j)
    return [symbol for symbol in symbols if symbol >= 0]


def merge_few_pairs(symbols: list[int], table: dict[int, int]) -> list[int]:
    """The same as :func:`merge_pairs`; quicker for an ordinary word, but its steps grow with the square of a word's length."""
    join_of, none = table.get, 1 << 2 * BITS
    symbols = symbols.copy()
    joins = [join_of(a << BITS | b, none) for a, b in pairwise(symbols)]
    while joins and (join := min(joins)) != none:
        i = joins.index(join)
        joined = symbols[i] = join & _SYMBOL
        del symbols[i + 1], joins[i]
        if i < len(joins):
            joins[i] = join_of(joined << BITS | symbols[i + 1], none)
        if i:
            joins[i - 1] = join_of(symbols[i - 1] << BITS | joined, none)
    return symbols


class Memo(dict):
    """Results of a function for values seen before, within a limit of about ``most_bytes``.

    When half of the limit is taken by new results, those not used since the
    last time are forgotten.  Values and results are strings or bytes.
    """

    #: What an entry takes besides its characters and bytes: two object headers and a slot in the table.
    ENTRY_BYTES = 200

    def __init__(self, function: Callable, most_bytes: int = 1 << 25) -> None:
        super().__init__()
        self.function, self.most_bytes, self.older, self.taken = function, most_bytes, {}, 0

    def __missing__(self, value):
        if self.taken >= self.most_bytes // 2:
            self.older = dict(self)
            self.clear()
            self.taken = 0
        result = self.older.get(value)
        if result is None:
            result = self.function(value)
        self.taken += self.ENTRY_BYTES + getsizeof(value) + getsizeof(result) - 2 * _EMPTY
        self[value] = result
        return result

    def forget(self) -> None:
        """Free all memory that results take."""
        self.clear()
        self.older, self.taken = {}, 0
