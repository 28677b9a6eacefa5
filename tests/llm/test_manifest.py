"""The Merkle manifest against one folded by hand in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import document_proofs, rows_before

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, extra string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold(nodes):
    """The root of the nodes and the siblings of each, as (before, after) from the bottom up."""
    paths = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for k, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(("".join(n for n, _ in run[:k]), "".join(n for n, _ in run[k + 1:])))
            above.append((digest("".join(n for n, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], paths


def by_hand(rows):
    def group_key(row):
        return row[1] is not None, (row[1] or "").encode()

    rows = sorted(rows, key=lambda r: (group_key(r), r[0] if r[0] is not None else -(1 << 63), leaf(*r[:5])))
    folded = [list(members) for _, members in groupby(rows, group_key)]
    trees = [fold([leaf(*r[:5]) for r in members]) for members in folded]
    root, tops = fold([subroot for subroot, _ in trees])
    found = []
    for members, (subroot, paths), top in zip(folded, trees, tops):
        for row, path in zip(members, paths):
            node = leaf(*row[:4], row[4] and row[4].lower())
            for before, after in path + top:
                node = digest(before + node + after)
            found.append((row[0], leaf(*row[:5]), subroot, root, digest("".join(b + a for b, a in path + top)), node, node == root))
    return sorted(found, key=str)


ROWS = [(i * 37, f"s{i % 3 and 1}", "en", i, f"Text {i}" if i % 4 else f"text {i}", "x") for i in range(300)]
ODD = [(None, "s0", None, None, None, None), (5, None, "de", 1, "ä", None), (5, None, "de", 1, "ä", None), (5, None, "de", 1, "Other", None),
       (-7, "s0", "", 0, "", ""), (1 << 62, "s0", "en", 1, "x", ""), (-(1 << 62), "s0", "en", 1, "y", ""), (1, "", "en", 1, "z", "")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:20] + ODD, ODD[:1], [(i, f"only{i}", "en", 1, "A", "") for i in range(18)]])
def test_proofs_equal_those_folded_by_hand(spark, rows):
    found = document_proofs(spark.createDataFrame(rows, SCHEMA), {"text": F.lower("text")})
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(rows)


def test_an_empty_table_gives_no_proofs(spark):
    assert document_proofs(spark.createDataFrame([], SCHEMA), {}).count() == 0


def test_rows_before_adds_up_over_spans_of_keys(spark):
    keys = [-5000, -1, 0, 3, 1023, 1024, 1 << 30, 1 << 57]
    counts = spark.createDataFrame([("g", key, i + 1) for i, key in enumerate(keys)], "group string, key bigint, rows bigint")
    found = {row["key"]: row["before"] for row in rows_before(counts).collect()}
    assert found == {key: sum(range(i + 1)) for i, key in enumerate(keys)}
