"""Hash-tree manifest of a dataset: proofs that show which rows changed, and a root for all.

Every row is hashed to a leaf.  The leaves of one source, in order of their ids,
form a tree in which each run of three nodes is hashed to a parent, until one is
left.  The sources' trees are the leaves of a last tree, whose root stands for the
whole table.

Nodes are dealt into aligned blocks.  A block keeps each of its levels as one string
of hashes laid end to end, so a parent is the hash of a fixed-width substring, and
the siblings on a leaf's way up are the substrings at its sides.  The top hashes of
the blocks are the leaves of the next, much smaller round, so no tree is ever in
one task, however large its source.

Defined cases: null values are told apart from empty text.  Rows without a source form
a tree of their own, the first; rows without an id come first in their tree, and rows
that share an id are ordered by their hash.  An empty table gives no rows.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.staging import stored

#: Nodes hashed to one parent, and levels that one block holds.
RUN, LEVELS = 3, 5
_HEX = 64


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values, each with its length so that no two rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``pos``, each row's place in its ``tree`` by ``key``, and ``n``, the rows of that tree.

    Rows are laid out in order once.  A place is then the distance to the first row of
    the tree in the same part, and the tree's rows in earlier parts.
    """
    laid = stored(rows.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "node")
                  .withColumn("spot", F.monotonically_increasing_id()), "manifest_leaves")
    laid = laid.withColumn("part", F.shiftrightunsigned("spot", 33))
    of_tree = Window.partitionBy("of")
    earlier = of_tree.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(laid.groupBy(F.col("tree").alias("of"), F.col("part").alias("in_part"))
                  .agg(F.min("spot").alias("first"), F.count("*").alias("rows"))
                  .select("of", "in_part", F.sum("rows").over(of_tree).alias("n"),
                          (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "manifest_runs")
    return (laid.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .select("tree", "item", "node", "n", (F.col("spot") + F.col("shift")).alias("pos")))


def _levels(nodes: Column, n: Column) -> Column:
    """A block's levels, each one string, from its nodes up; the last ends with the tree."""
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * _HEX)).cast("int"))
        return F.array_join(F.transform(runs, lambda i: F.sha2(
            F.substring(level, i * (RUN * _HEX) + 1, F.lit(RUN * _HEX)).cast("binary"), 256)), "")
    spans = F.array(*[F.lit(RUN ** k).cast("long") for k in range(LEVELS)])
    return F.aggregate(spans, F.array(F.array_join(nodes, "")), lambda found, span: F.concat(found, F.array(
        F.when(n > span, parents(F.element_at(found, -1))).otherwise(F.element_at(found, -1)))))


def _siblings(levels: Column, at: Column, n: Column) -> Column:
    """What lies before and after the node at place ``at`` of its block in its run, level by level."""
    def beside(k: int) -> Column:
        i = F.floor(at / RUN ** k).cast("int")
        own, level = i % RUN, levels[k]
        return F.struct(F.substring(level, (i - own) * _HEX + 1, own * _HEX).alias("before"),
                        F.substring(level, (i + 1) * _HEX + 1, (RUN - 1 - own) * _HEX).alias("after"))
    return F.filter(F.array(*[F.when(n > RUN ** k, beside(k)) for k in range(LEVELS)]), lambda s: s.isNotNull())


def _climb(nodes: DataFrame) -> DataFrame:
    """Give each node (tree, pos, n, node, item) the ``root`` of its tree and its ``path`` there."""
    width = RUN ** LEVELS
    members = F.array_sort(F.collect_list(F.struct("pos", "node", "item")))
    blocks = stored(nodes.groupBy("tree", "n", F.floor(F.col("pos") / width).alias("block")).agg(members.alias("members"))
                    .withColumn("levels", _levels(F.transform("members", lambda m: m["node"]), F.col("n"))), "manifest_blocks")
    top = F.element_at("levels", -1)
    if blocks.where(F.col("n") > width).isEmpty():
        whole = blocks.withColumn("root", top).withColumn("above", F.lit(None))
    else:
        upper = _climb(blocks.select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / width).alias("n"),
                                     top.alias("node"), F.lit(0).alias("item")))
        upper = stored(upper.select(F.col("tree").alias("of"), "pos", "root", F.col("path").alias("above")), "manifest_upper")
        whole = blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("pos"))).drop("of", "pos")
    path = _siblings(F.col("levels"), F.col("m.pos") % width, F.col("n"))
    rows = whole.select("tree", "n", "levels", "root", "above", F.explode("members").alias("m"))
    return rows.select("tree", "m.pos", "m.node", "m.item", "root",
                       F.concat(path, F.coalesce(F.col("above").cast(_PATH), F.array().cast(_PATH))).alias("path"))


_PATH = "array<struct<before:string,after:string>>"


def manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
             carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``carry``, leaf, subroot, root and path.

    ``fields`` are what a leaf covers.  ``subroot`` stands for the document's source and
    ``root`` for the table.  ``path`` holds the hashes beside the document's own way to the
    root, from which :func:`folded` finds the root again.
    """
    leaves = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), leaf_hash(*map(F.col, fields)).alias("node"),
                         F.struct("doc_id", *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("item"))
    in_source = stored(_climb(_numbered(leaves)), "manifest_sources")
    roots = in_source.where("pos = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"),
                                              F.struct(F.col("tree").alias("source")).alias("item"))
    sources = stored(_climb(_numbered(roots)).select("item.source", F.col("root").alias("all"), F.col("path").alias("rest")),
                     "manifest_roots")
    return (in_source.join(sources, F.col("tree").eqNullSafe(F.col("source")))
            .select("item.doc_id", *[F.col(f"item.c{i}").alias(c) for i, c in enumerate(carry)], F.col("node").alias("leaf"),
                    F.col("root").alias("subroot"), F.col("all").alias("root"), F.concat("path", "rest").alias("path")))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the hashes of a path."""
    return F.aggregate(path, leaf, lambda own, beside: F.sha2(
        F.concat(beside["before"], own, beside["after"]).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """One hash for all hashes of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)
