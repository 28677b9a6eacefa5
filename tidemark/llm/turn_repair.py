"""Finds faults in conversations and repairs them with the cheapest edits.

A well-formed conversation is empty, or pairs of a user and an assistant turn,
after a system turn or not.  Turns can be kept, given another role, deleted, or
inserted without text.  A blank turn, and one that repeats an earlier one, must
go; one whose text breaks off costs extra if it stays.

The turns are aligned with the alternating role string of every length that can
be as cheap as the best repair known so far.  Each of these strings is the end of
the longer ones, so one table of edit distances serves them all, and only a band
around its diagonal is filled: what lies outside costs more than that repair.
Among equally cheap repairs the one whose edits, written as their initials, come
first in the alphabet is taken.

Defined results: a null role or text counts as one space; turns of the same
number are ordered by role and text; null numbers come first and leave no gaps;
conversations without a number share the null one; an empty table gives no rows;
other columns are never read.  A conversation is repaired in one task, as its
edits depend on each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import over_batches, small_batches

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

_NEVER = 1 << 29
_RESULT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           "repaired array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn ``(role, text)``, or an empty string."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return found


class Alignment:
    """Least costs of turning the turns from ``i`` on into the last ``r`` roles of ``...uaua``.

    ``initials`` are those of the roles, or a space where a turn must go.
    """

    def __init__(self, initials: str, kept: list[int]) -> None:
        self.initials, self.kept, self.n = initials, kept, len(initials)
        most = self._some_repair()
        self.below = most // DELETE
        #: Column d of row i is for r = n - i - below + d.
        self.width = self.below + most // INSERT + 1
        column = np.arange(self.width + 1)
        self.table = np.full((self.n + 1, self.width + 1), _NEVER, np.int32)  # the last column stays out of reach
        for i in range(self.n, -1, -1):
            row, r = self.table[i], self.n - i - self.below + column
            if i == self.n:
                row[r == 0] = 0
            else:
                row[:-1] = self.table[i + 1, 1:] + DELETE
                if initials[i] != " ":
                    other = np.where(r % 2, initials[i] != "a", initials[i] != "u")
                    np.minimum(row, self.table[i + 1] + kept[i] + REROLE * other, out=row, where=r > 0)
            row[r < 0] = _NEVER
            np.copyto(row, np.minimum.accumulate(row - INSERT * column) + INSERT * column)
            row[-1] = _NEVER

    def _some_repair(self) -> int:
        """What it costs to delete turns only where that is needed, and to deal out the roles in turn."""
        staying = [i for i, initial in enumerate(self.initials) if initial != " "]
        staying = staying[:len(staying) // 2 * 2]
        roles = sum(self.kept[i] + REROLE * (self.initials[i] != "ua"[at % 2]) for at, i in enumerate(staying))
        return min(DELETE * self.n, roles + DELETE * (self.n - len(staying)))

    def cost(self, i: int, r: int) -> int:
        column = r - self.n + i + self.below
        return int(self.table[i, column]) if 0 <= column < self.width and r >= 0 else _NEVER

    def edits(self, i: int, r: int) -> str:
        """The cheapest edits from a place on, the first in the alphabet."""
        audit = []
        while i < self.n or r:
            cost = self.cost(i, r)
            if i < self.n and cost == self.cost(i + 1, r) + DELETE:
                audit.append("D")
                i += 1
            elif r and cost == self.cost(i, r - 1) + INSERT:
                audit.append("I")
                r -= 1
            else:
                audit.append("K" if self.initials[i] == "ua"[r % 2] else "R")
                i, r = i + 1, r - 1
        return "".join(audit)

    def best(self) -> tuple[int, str]:
        """Cost and edits of the best repair, with a system turn at the start or without."""
        longest = self.n + self.width
        starts = [(self.cost(0, r), "", 0, r) for r in range(0, longest, 2)]
        for i, initial in enumerate(self.initials):
            if initial == "s":
                before = DELETE * i + self.kept[i]
                starts += [(before + self.cost(i + 1, r), "D" * i + "K", i + 1, r) for r in range(2, longest, 2)]
        least = min(start[0] for start in starts)
        return least, min(first + self.edits(i, r) for cost, first, i, r in starts if cost == least)


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Counts of faults, cost, edits and repaired turns of one conversation, its turns ``(number, role, text)`` in order."""
    numbers = {number for number, _, _ in turns if number is not None}
    said = [(role, text) for _, role, text in turns]
    found = faults(said)
    initials = "".join(" " if fault in ("blank", "duplicate") else role[:1].strip() or "-" for (role, _), fault in zip(said, found))
    cost, audit = Alignment(initials, [KEEP_TRUNCATED * (fault == "truncated") for fault in found]).best()
    left, repaired = iter(said), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            role = ROLES["a" if repaired and repaired[-1]["role"][0] == "u" else "u"]
        if edit != "D":
            repaired.append({"role": role, "text": text})
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(said))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults, the cost and initials of the edits, and the repaired turns."""
    names = [part.split()[0] for part in _RESULT.split(", ")[:7]] + ["repaired"]

    def repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        types = [pa.int64()] * 6 + [pa.string(), said]
        for batch in small_batches(batches):
            rows = [repair([tuple(turn.values()) for turn in conversation.as_py()]) for conversation in batch]
            yield pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    turn = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.arrow_udf(over_batches(repairs), f"struct<{_RESULT}>")("turns").alias("found")).select("conv_id", "found.*")


def transcript_digest(turns: Column) -> Column:
    """SHA-256 of all turns as lines ``role:text``."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
