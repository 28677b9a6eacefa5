"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import random
from heapq import heappop, heappush

from tidemark.llm.turn_repair import Alignment, repaired_conversations, transcript_digest

#: Which role may follow: after nothing, a system, a user or an assistant turn.
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(initials, kept):
    """Cost and edits of the first complete repair when all partial ones are tried in order of cost and edits."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, edits, i, last = heappop(heap)
        if best and cost > best[0]:
            return best
        if i == len(initials) and last in ("", "a") and (best is None or (cost, edits) < best):
            best = cost, edits
        steps = [(5, "I", i, role) for role in "ua"]
        if i < len(initials):
            steps.append((2, "D", i + 1, None))
            if initials[i] != " ":
                steps += [(kept[i], "K", i + 1, initials[i])] + [(kept[i] + 1, "R", i + 1, role) for role in "ua"]
        for more, edit, to, role in steps:
            after = last if role is None else FOLLOWS.get((last, role))
            if after is not None and len(edits) < 2 * len(initials) + 3:
                heappush(heap, (cost + more, edits + edit, to, after))
    return best


def test_alignment_finds_the_cheapest_edits_first_in_the_alphabet():
    chosen = random.Random(7)
    for _ in range(1500):
        initials = "".join(chosen.choices("uuaas t", k=chosen.randint(0, 6)))
        kept = [chosen.choice([0, 0, 5]) for _ in initials]
        assert Alignment(initials, kept).best() == cheapest(initials, kept), (initials, kept)


def test_faults_edits_and_repaired_turns(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Yes?"), (1, 5, "user", "  "),
             (2, None, None, None), (3, 0, "user", "Why"), (3, 1, "assistant", "So.")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    found = repaired_conversations(spark.createDataFrame(turns, schema).repartition(3))
    rows = {r["conv_id"]: r for r in found.withColumn("digest", transcript_digest(found["repaired"])).collect()}
    assert tuple(rows[1])[1:8] == (2, 1, 1, 0, 3, 5, "KKDRD")
    assert rows[1]["digest"] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Yes?").hexdigest()
    assert tuple(rows[2])[1:8] == (0, 1, 0, 0, 0, 2, "D") and rows[2]["digest"] == hashlib.sha256(b"").hexdigest()
    assert tuple(rows[3])[1:8] == (0, 0, 0, 1, 0, 4, "DD")
    assert repaired_conversations(spark.createDataFrame([], schema)).count() == 0


def test_long_conversations_are_repaired_whole():
    initials = "ua" * 1500
    assert Alignment(initials, [0] * len(initials)).best() == (0, "K" * 3000)
    assert Alignment(initials[:700] + " " + initials[700:], [0] * 3001).best() == (2, "K" * 700 + "D" + "K" * 2300)
