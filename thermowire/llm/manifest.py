"""A Merkle manifest of a dataset: prove that a row belongs to it, or that it was changed.

Every row becomes a leaf digest.  The leaves of a group, in order, are folded
three at a time until one digest is left, and the digests of all groups are
folded likewise into the root.  A row's proof lists the digests beside its
own on the way up: whoever holds the row, the proof and the root can check
the row without the rest of the data.

Only every sixth level of a tree is stored.  A node of a stored level and the
at most 729 nodes below it that the next lower stored level holds form a
subtree; proofs work out its inner levels anew and keep none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowire.llm.ranking import numbered
from thermowire.llm.tables import read_table, stored
from thermowire.llm.text import small_enough

#: Nodes that are folded into one.
FANOUT = 3
#: Levels from one stored level to the next.
STRIDE = 6
BLOCK = FANOUT**STRIDE


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_of(columns: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(nodes: Column) -> Column:
    last = F.floor((F.size(nodes) - 1) / FANOUT)
    return F.transform(F.sequence(F.lit(0).cast("long"), last),
                       lambda i: digest(F.array_join(F.slice(nodes, i.cast("int") * FANOUT + 1, F.lit(FANOUT)), "")))


def _levels(nodes: Column, height: Column) -> Column:
    """``nodes`` and the levels that follow from them, up to ``height`` folds."""
    folds = F.slice(F.array_repeat(F.lit(0), STRIDE), F.lit(1), height)
    return F.aggregate(folds, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))


def _beside(levels: Column, height: Column, place: Column) -> Column:
    """What stands left and right of the node ``place`` (from 0) and of its ancestors, from the bottom up."""
    def step(level: Column, k: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(FANOUT)), k)).cast("int")
        in_run = F.pmod(at, F.lit(FANOUT))
        return F.struct(
            F.array_join(F.slice(level, at - in_run + 1, in_run), "").alias("left"),
            F.array_join(F.slice(level, at + 2, FANOUT - 1 - in_run), "").alias("right"))

    return F.transform(F.slice(levels, F.lit(1), height), step)


def _with_blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """The subtrees above ``nodes`` (``tree, position, size, digest``): their nodes in order, and how often to fold them.

    Below the top of a tree every subtree has the full height; at the top, folding ends with a single node.
    """
    top = F.lit(0)
    for k in range(STRIDE):
        top = F.when(F.col("size") > FANOUT**k, F.lit(k + 1)).otherwise(top)
    return nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", *carried))).alias("nodes")
    ).withColumn("height", F.when(F.col("size") > BLOCK, F.lit(STRIDE)).otherwise(top))


def _folded(nodes: DataFrame) -> DataFrame:
    """The nodes of the next stored level."""
    levels = _levels(F.col("nodes.digest"), F.col("height"))
    return _with_blocks(nodes).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.element_at(F.element_at(levels, -1), 1).alias("digest"))


def _paths(nodes: DataFrame, above: DataFrame, *carried: str) -> DataFrame:
    """What stands beside each node up to the root, from what stands beside the nodes of the stored level ``above``."""
    above = above.select("tree", F.col("position").alias("block"), F.col("path").alias("upper"))
    blocks = _with_blocks(nodes, *carried).join(above, ["tree", "block"])

    def proven(levels: Column) -> Column:
        return F.transform("nodes", lambda node: F.struct(
            node["position"].alias("position"), node["digest"].alias("digest"), *[node[c].alias(c) for c in carried],
            F.concat(_beside(levels, F.col("height"), node["position"] - F.col("block") * BLOCK), F.col("upper")).alias("path")))

    # An array of one element makes the inner levels once for all nodes of a subtree.
    found = F.transform(F.array(_levels(F.col("nodes.digest"), F.col("height"))), proven)
    return blocks.select("tree", F.inline(found[0]))


def _stored_levels(nodes: DataFrame, name: str) -> list[DataFrame]:
    """``nodes``, and each stored level above them up to the roots of all trees."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or largest > 1:
        levels.append(stored(_folded(levels[-1]), name))
        largest = -(-largest // BLOCK)
    return levels


def prove(leaves: DataFrame, by: str, order: str) -> DataFrame:
    """Fold ``leaves`` into one root, and add ``subroot``, ``root`` and ``path`` to each of them.

    ``leaves`` has a digest in ``leaf``, the columns ``by`` (the group) and
    ``order`` (the place in it) and any more.  ``path`` lists, from the leaf
    up, the digests left and right of the way to the root.  Groups come in
    the order of their UTF-8 bytes, null first.  Leaves equal in ``order``
    (null first) come in the order of their digests.  An empty table has no
    root and gives no rows.
    """
    packed = stored(leaves.select(
        F.col(f"`{by}`").alias("group"), F.col(f"`{order}`").alias("place"), "leaf", F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")),
        "manifest-leaves")
    sizes = stored(packed.groupBy("group").agg(F.count(F.lit(1)).alias("size")), "manifest-groups")
    trees = numbered(sizes, [F.asc_nulls_first("group")], "manifest-trees").withColumnsRenamed({"position": "tree", "group": "of"})
    places = numbered(packed, [F.asc_nulls_first("place"), F.asc("leaf")], "manifest-order", within=["group"])
    nodes = places.join(small_enough(trees), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "position", "size", F.col("leaf").alias("digest"), "row")
    levels = _stored_levels(stored(nodes, "manifest-nodes"), "manifest-level")

    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), "digest")
    n_trees = subroots.count()
    tops = _stored_levels(subroots.withColumn("size", F.lit(n_trees).cast("long")), "manifest-top")
    root = tops[-1].first()
    paths = tops[-1].select("tree", "position", F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    for level in reversed(tops[:-1]):
        paths = _paths(level, paths)
    subpaths = paths.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"))
    paths = subpaths
    for level in reversed(levels[1:-1]):
        paths = _paths(level, paths)
    proven = _paths(levels[0], paths, "row")
    return proven.join(small_enough(subpaths.select("tree", "subroot")), "tree").select(
        "row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path")


def siblings(path: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def folded_with(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the digests of a proof."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its proof, tried on a copy of the documents in which half of them lost their line feeds."""
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = prove(docs.select("doc_id", "source", leaf_of([*fields, F.col("text")]).alias("leaf"), leaf_of([*fields, changed]).alias("seen")),
                   "source", "doc_id")
    folded = folded_with(F.col("seen"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", digest(siblings(F.col("path"))).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
