"""A Merkle manifest of a corpus: one root for all documents, and for each document the witness that ties
it to the root.

Documents of one source form a tree, ordered by doc_id. Three neighbours share a parent, whose digest is
that of their digests; the last parent of a level may have fewer children. The roots of the sources form a
last tree. A document whose content is presented later belongs to the corpus if its digest, folded with its
witness, gives the root again.

Digests are appended in order. Every subtree that is still open keeps the part of its witness that is known
already, and each sibling that completes later extends it. Blocks of 729 nodes are appended in separate
tasks; the roots of the blocks are appended in the same way to the level above, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch

#: Children of a parent, and the levels that one task builds.
CHILDREN, LEVELS = 3, 6
BLOCK = CHILDREN ** LEVELS

#: From the leaf up, the digests to the left and to the right of one's own among the children of a parent.
WITNESS = "array<struct<`left`: string, `right`: string>>"


def document_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a document's doc_id, source, lang, n_chars and text, each with its length; null as "-"."""
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text]
    parts = [F.concat(F.octet_length(v), F.lit(":"), v) for v in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256)


def fold(digest: str | Column, witness: str | Column = "witness") -> Column:
    """The root that a leaf's digest gives with a witness."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, start, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def siblings_digest(witness: str | Column = "witness") -> Column:
    """SHA-256 of all digests of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["left"], s["right"])), ""), 256)


class Subtree:
    """A node with the digests of its siblings, as far as they are known, and later its parent."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str, left: str):
        self.digest, self.left, self.right, self.parent = digest, left, "", None


class Appender:
    """Takes digests in order and keeps the open subtrees of every level."""

    def __init__(self) -> None:
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str, level: int = 0) -> Subtree:
        if level == len(self.open):
            self.open.append([])
        siblings = self.open[level]
        for subtree in siblings:
            subtree.right += digest
        added = Subtree(digest, "".join([s.digest for s in siblings]))
        siblings.append(added)
        if len(siblings) == CHILDREN:
            self._complete(level)
        return added

    def _complete(self, level: int) -> None:
        children, self.open[level] = self.open[level], []
        parent = self.append(hashlib.sha256("".join([c.digest for c in children]).encode()).hexdigest(), level + 1)
        for child in children:
            child.parent = parent

    def close(self, levels: int) -> Subtree:
        """Complete what is open below `levels` and return the only subtree there."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0]


def _append_block(digests: Iterable[str], total: int) -> tuple[list[Subtree], Subtree]:
    """Append a block of a level that has `total` nodes; returns their subtrees and the top."""
    levels = next(n for n in range(LEVELS + 1) if n == LEVELS or CHILDREN ** n >= total)
    appender = Appender()
    leaves = [appender.append(d) for d in digests]
    return leaves, appender.close(levels)


def _numbered(nodes: DataFrame, tree: str, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Replace column `tree` by a number that ascends with it (null first), and add `place`, the node's place
    by `order` in its tree, and `total`, the nodes of the tree.

    Rows are sorted over all tasks. Counts per task and tree give the places where each task starts.
    """
    rows = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order, "digest")
    rows = scratch.table(rows.withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33).alias("_task")
    pieces = rows.groupBy(F.col(tree).alias("_tree"), task).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    one = Window.partitionBy("_tree")
    before = one.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_tree", F.col("_task").alias("_piece"), F.min("_first").over(one).alias("_number"),
                           F.sum("_n").over(one).alias("total"),
                           (F.col("_first") - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_zero"))
    placed = rows.join(pieces, F.col(tree).eqNullSafe(F.col("_tree")) & (task == F.col("_piece")))
    return placed.withColumns({tree: F.col("_number"), "place": F.col("_at") - F.col("_zero")}).drop(
        "_at", "_tree", "_piece", "_number", "_zero")


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes of the level that is LEVELS above `nodes` (tree, total, place, digest)."""
    def top(key: tuple, block: pa.Table) -> pa.Table:
        tree, total, place = (k.as_py() for k in key)
        found = _append_block(block.sort_by("place")["digest"].to_pylist(), total)[1]
        return pa.table({"tree": [tree], "total": [-(-total // BLOCK)], "place": [place], "digest": [found.digest]})

    return (nodes.select("tree", "total", "place", "digest").groupBy("tree", "total", F.expr(f"place div {BLOCK}").alias("block"))
            .applyInArrow(top, "tree long, total long, place long, digest string"))


def _climb(nodes: DataFrame, scratch: Scratch, name: str) -> list[DataFrame]:
    """`nodes` and the levels of tops above them, up to the one with a single node per tree."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("total")).first()[0] or 0) > 1:
        levels.append(scratch.table(_tops(levels[-1]), f"{name}-{len(levels)}"))
    return levels


def _with_witnesses(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to `nodes` their witness and the other columns of their block's top.

    `above` holds the tops (tree, place) with their own witness, which continues that of the nodes.
    """
    given = [c for c in above.columns if c not in ("tree", "total", "place", "digest", "witness")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in [*nodes.schema, *(above.schema[c] for c in given)]]

    def attach(block: pa.Table, tops: pa.Table) -> pa.Table:
        block, top = block.drop_columns("block").sort_by("place"), tops.to_pylist()[0]
        ends, lefts, rights = [0], [], []
        for node in _append_block(block["digest"].to_pylist(), block["total"][0].as_py())[0]:
            while node.parent:
                lefts.append(node.left)
                rights.append(node.right)
                node = node.parent
            lefts += [s["left"] for s in top["witness"]]
            rights += [s["right"] for s in top["witness"]]
            ends.append(len(lefts))
        for name in given:
            block = block.append_column(name, pa.array([top[name]] * len(block), tops[name].type))
        steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    blocks = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(attach, ", ".join([*fields, f"witness {WITNESS}"]))


def add_witnesses(leaves: DataFrame) -> DataFrame:
    """Add `subroot` (the root of the row's source), `root` and `witness` to `leaves` (doc_id, source, digest).

    Sources are ordered by their bytes, null first, and documents by doc_id; rows with the same doc_id by
    digest. Other columns stay, so what is to be checked against the witness can travel along. An empty
    table gives no rows.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    named = leaves.withColumnsRenamed({c: f"kept_{c}" for c in leaves.columns if c != "digest"})
    # Written first: sorting reads its input twice, and the digests are made from whole texts.
    named = scratch.table(named.withColumn("tree", F.col("kept_source")), "digests")
    nodes = _numbered(named, "tree", ["kept_doc_id"], scratch, "leaves")
    documents = _climb(nodes, scratch, "documents")
    subroots = documents[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _climb(_numbered(subroots, "tree", ["source"], scratch, "subroots"), scratch, "sources")
    above = sources[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast(WITNESS).alias("witness"))
    for level in reversed(sources[:-1]):
        above = _with_witnesses(level, above)
    above = scratch.table(above.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"),
                                       F.col("digest").alias("subroot"), "root", "witness"), "witnesses")
    for level in reversed(documents[:-1]):
        above = _with_witnesses(level, above)
    return above.select(*[F.col(c if c == "digest" else f"kept_{c}").alias(c) for c in leaves.columns], "subroot", "root", "witness")
