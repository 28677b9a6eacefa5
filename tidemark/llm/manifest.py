"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of a group stand in order of their id; up to 16
neighbours at a time become one node, level by level, until one is left.  These
group roots, in order of their group, are reduced to the root of the dataset in
the same way.  Whoever holds a row, its proof and the root can tell whether the
row has changed.

No leaves are sorted.  The ids of a group form a bitmap, kept as its non-empty
64-bit words, and a directory of counts tells how many ids lie before each word;
so a leaf finds its place by counting bits.  From its place follow its run of 16
and its slot in it at every level.

Defined results: null groups come first, a null id counts as the smallest one,
rows of the same group and id stand in order of their digest, and repeated rows
are leaves of their own; a group of one row has that leaf as its root; an empty
table gives no rows; columns that are not asked for are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Neighbouring nodes that become one node of the next level.
FAN_OUT = 16
#: So many entries, as a power of two, are summed up in one row of the next directory level.
SPAN_BITS = 10
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values written one after another, each with its size in bytes; a null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def rows_before(counts: DataFrame) -> DataFrame:
    """How many rows of a group lie before each ``key``, given ``group, key, rows``.

    Sums run within spans of keys, and the spans' totals are summed up in the
    same way, so no task sees more than one span of a group.
    """
    low, high = counts.agg(F.min("key"), F.max("key")).first()
    one_span = low is None or high - low < 1 << SPAN_BITS
    spans = counts.withColumn("span", F.lit(0) if one_span else F.shiftright("key", SPAN_BITS))
    earlier = Window.partitionBy("group", "span").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    within = spans.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    if one_span:
        return within.drop("span")
    totals = rows_before(spans.groupBy("group", F.col("span").alias("key")).agg(F.sum("rows").alias("rows")))
    totals = totals.select("group", F.col("key").alias("span"), F.col("before").alias("before_span"))
    return within.join(totals, ["group", "span"]).withColumn("before", F.col("before") + F.col("before_span")).drop("span", "before_span")


def placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its group, from 0; takes ``group, id, digest`` and any other columns."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    keyed = leaves.withColumn("key", F.shiftright("id", 6))
    words = stored(keyed.groupBy("group", "key").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows")), "bitmap-words")
    directory = rows_before(words)
    repeats = F.col("rows") > F.bit_count("bits")
    single = keyed.join(directory.where(~repeats), ["group", "key"])
    single = single.withColumn("place", F.col("before") + F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(id & 63 as int))")))
    # Where an id occurs more than once, its leaves are counted in order of their digest.
    earlier = Window.partitionBy("group", "key").orderBy("id", *leaves.columns).rowsBetween(Window.unboundedPreceding, -1)
    counted = keyed.join(directory.where(repeats), ["group", "key"]).groupBy(*leaves.columns, "key", "before").agg(F.count("*").alias("copies"))
    first = F.col("before") + F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    several = counted.withColumn("first", first).withColumn("place", F.explode(F.expr("sequence(first, first + copies - 1)")))
    return single.select(*leaves.columns, "place").unionByName(several.select(*leaves.columns, "place"))


def runs(nodes: DataFrame, *about: str) -> DataFrame:
    """Runs of neighbouring nodes as arrays ordered by slot; each node has its digest and the columns ``about``."""
    slot = F.struct((F.col("place") % FAN_OUT).alias("slot"), F.struct("digest", *about).alias("node"))
    slots = nodes.groupBy("group", F.expr(f"place div {FAN_OUT}").alias("run")).agg(F.map_from_entries(F.collect_list(slot)).alias("slots"))
    return slots.select("group", "run", F.expr("transform(sequence(0L, size(slots) - 1L), i -> slots[i])").alias("nodes"))


#: A group's only node is not reduced again: it is the group's root.
_IS_ROOT = "run = 0 AND size(nodes) = 1"


def parents(level: DataFrame) -> DataFrame:
    """The node that each run becomes."""
    digest = f"if({_IS_ROOT}, nodes[0].digest, sha2(array_join(transform(nodes, n -> n.digest), ''), 256))"
    return level.select("group", F.col("run").alias("place"), F.expr(digest).alias("digest"))


def levels_up(nodes: DataFrame, *about: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs, from the leaves on, and the root of each group."""
    levels, many = [], True
    while many:
        levels.append(stored(runs(nodes, *about), f"manifest-level-{len(levels)}"))
        nodes, about = parents(levels[-1]), ()
        many = not levels[-1].where("run > 0").isEmpty()
    return levels, nodes.drop("place")


def paths_down(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The siblings of every leaf and of all nodes above it, from the bottom to the root.

    ``paths`` holds those of each group's root.  A path has one entry a level:
    the digests ``before`` and ``after`` the node in its run.
    """
    siblings = """struct(array_join(transform(slice(nodes, 1, i), n -> n.digest), '') AS before,
                         array_join(transform(slice(nodes, i + 2, size(nodes)), n -> n.digest), '') AS after)"""
    child = f"transform(nodes, (node, i) -> struct(node, i AS slot, if({_IS_ROOT}, path, concat(array({siblings}), path)) AS path))"
    paths = paths.withColumn("place", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        above = paths.select("group", F.col("place").alias("run"), "path")
        below = level.join(above, ["group", "run"]).select("group", "run", F.explode(F.expr(child)).alias("child"))
        paths = below.select("group", (F.col("run") * FAN_OUT + F.col("child.slot")).alias("place"), "child.node", "child.path")
    return paths


def in_order(groups: DataFrame) -> DataFrame:
    """Number the groups from 0 in order of their name, with a distributed sort."""
    numbered = stored(groups.orderBy("group").withColumn("row", F.monotonically_increasing_id()), "manifest-groups")
    numbered = numbered.withColumn("key", F.shiftright("row", 33))  # the upper bits of such a number are the partition's
    parts = rows_before(numbered.groupBy(F.lit("").alias("group"), "key").agg(F.count("*").alias("rows")))
    place = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(parts.select("key", "before"), "key").withColumn("place", place).drop("key", "row", "before")


def manifest(leaves: DataFrame) -> DataFrame:
    """Add to each leaf its group's ``subroot``, the ``root`` of all, and its ``path`` of siblings.

    Takes ``group`` and ``digest`` as text, ``id`` as a whole number, and any other columns.
    """
    about = [c for c in leaves.columns if c not in ("group", "digest")]
    named = leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))  # null sorts first and joins
    ids = named.withColumn("given_id", F.col("id")).withColumn("id", F.coalesce("id", F.lit(-(1 << 63))))
    levels, subroots = levels_up(placed(ids).drop("id").withColumnRenamed("given_id", "id"), *about)
    tops, roots = levels_up(in_order(subroots).select(F.lit("").alias("group"), "place", "digest", F.col("group").alias("name")), "name")
    top_paths = paths_down(tops, roots.select("group", F.array().cast(_PATH).alias("path")))
    group_paths = top_paths.select(F.col("node.name").alias("group"), "path")
    found = paths_down(levels, group_paths).join(subroots.withColumnRenamed("digest", "subroot"), "group")
    root = roots.first()
    return found.select(F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)).alias("group"), "node.*", "subroot",
                        F.lit(root and root["digest"]).alias("root"), "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings; it equals the manifest's only for an unchanged row."""
    return F.aggregate(path, digest, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))


def document_proofs(documents: DataFrame, received: dict[str, Column]) -> DataFrame:
    """The manifest of ``documents`` by source, and whether each row as ``received`` still fits it.

    ``received`` maps the columns that may have changed on the way to their values.
    """
    columns = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    leaves = documents.select(F.col("source").alias("group"), F.col("doc_id").cast("bigint").alias("id"),
                              row_digest(*columns.values()).alias("digest"), row_digest(*(columns | received).values()).alias("received"))
    proofs = manifest(stored(leaves, "manifest-leaves"))
    folded = proofs.withColumn("folded_root", folded_root(F.col("received"), F.col("path")))
    return folded.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
