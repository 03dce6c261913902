"""Merkle manifest of a dataset: one digest that stands for all rows, and a short proof for each row.

The rows of a group, in order, are the leaves of a tree in which every ARITY neighbours have a parent, up to one top.  The
tops of all groups, in order of group, are the leaves of one more tree, whose top is the root of the dataset.  A digest is the
lowercase hex SHA-256 of the joined digests below it.

Trees are built by aligned blocks: each builder takes the next ARITY ** HEIGHT nodes of a tree and appends every node to
its log as soon as the node is complete, which is postorder.  The tops of the blocks are the nodes of the next layer.  Where a
node stands in a log follows from the number of nodes below it, so a proof reads its siblings by position and no index is kept.

Defined results for odd input: rows without a group come first and are a group; rows without an order come first in theirs; rows
that repeat another one are leaves of their own; a lone leaf is the top of its tree; an empty table has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sellerscope.llm.near_duplicates import written
from sellerscope.session import run_dir

ARITY = 3
#: Levels that one builder adds: a block has up to 2187 nodes at its bottom.
HEIGHT = 7
BLOCK = ARITY**HEIGHT
#: What stands beside a node in its run: the joined digests before it and after it.
SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*fields: Column) -> Column:
    """Digest of a row's fields.  Each counts with its length in bytes, so no two rows read alike; a null is ``-``."""
    values = [field.cast("string") for field in fields]
    parts = [F.concat(F.octet_length(value).cast("string"), F.lit(":"), value) for value in values]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in parts]), 256)


def height_of(n: int) -> int:
    """Levels above ``n`` leaves, at most HEIGHT: a larger tree goes on in the next layer."""
    return next((level for level in range(HEIGHT) if ARITY**level >= n), HEIGHT)


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a block, each as soon as it is complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height + 1)]

    def append(node: str, level: int) -> None:
        log.append(node)
        runs[level].append(node)
        if len(runs[level]) == ARITY and level < height:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        append(sha256("".join(run).encode()).hexdigest(), level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(height):  # the last run of a level may be short
        if runs[level]:
            close(level)
    return log


def positions(n: int, height: int) -> list[np.ndarray]:
    """Place in the log of each node, by level, for a block of ``n`` leaves.

    When the first ``e`` leaves and all that they complete are in the log, level k has ceil(e / ARITY ** k) nodes.  The node of
    the highest level that ends there is the last one.
    """
    ends = [np.minimum(np.arange(1, -(-n // ARITY**level) + 1) * ARITY**level, n) for level in range(height + 1)]
    counts = lambda end: sum(-(-end // ARITY**level) for level in range(height + 1))
    return [counts(end) - 1 - (height - level) for level, end in enumerate(ends)]


def siblings_in(log: list[str], n: int, height: int) -> tuple[list[tuple[str, str]], np.ndarray]:
    """What stands before and after each node of a block, and for each leaf which of these lie on its way to the top."""
    found, ways, leaves = [], np.zeros((n, height), "int64"), np.arange(n)
    for level, places in enumerate(positions(n, height)[:height]):
        ways[:, level] = len(found) + leaves // ARITY**level
        nodes = [log[place] for place in places.tolist()]
        for at in range(len(nodes)):
            begin = at - at % ARITY
            found.append(("".join(nodes[begin:at]), "".join(nodes[at + 1 : begin + ARITY])))
    return found, ways


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """(tree, at, n, item) of all leaves (tree, item): place in the tree by item, from 0, and size of the tree.

    Leaves are dealt into ranges, so a large tree spans many tasks.  Range bounds are drawn anew in each run, so the ranges are
    written before their rows are counted.
    """
    keys = ["tree", "item.key", "item.node"]
    dealt = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = dealt.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    dealt = written(dealt, folder, "leaves")
    sizes = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("tree").orderBy("part")) - F.col("size")
    whole = F.sum("size").over(Window.partitionBy("tree"))
    sizes = sizes.select("tree", "part", (earlier - F.col("first")).alias("shift"), whole.alias("n"))
    return dealt.join(sizes, ["tree", "part"]).select("tree", (F.col("row") + F.col("shift")).alias("at"), "n", "item")


def write_logs(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The blocks of all trees with their logs, layer by layer, as (tree, block, n, items, log)."""

    def logs(items: pa.Array, last: pa.Array) -> pa.Array:
        blocks = ((block.values.field("node").to_pylist(), whole) for block, whole in zip(items, last.to_pylist()))
        return pa.array([append_log(b, height_of(len(b)) if whole else HEIGHT) for b, whole in blocks], pa.list_(pa.string()))

    layers: list[DataFrame] = []
    while not layers or not nodes.isEmpty():
        items = F.array_sort(F.collect_list(F.struct("at", "item")))
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "n").agg(items.alias("items"))
        blocks = blocks.withColumn("items", F.transform("items", lambda i: i["item"]))
        blocks = blocks.withColumn("log", F.arrow_udf(logs, "array<string>")("items", F.col("n") <= BLOCK))
        layers.append(written(blocks, folder, f"layer-{len(layers)}"))
        nodes = layers[-1].where(F.col("n") > BLOCK).select(
            "tree",
            F.col("block").alias("at"),
            F.ceil(F.col("n") / BLOCK).alias("n"),
            F.struct(F.element_at("log", -1).alias("node")).alias("item"),
        )
    return layers


def tops_of(layers: list[DataFrame]) -> DataFrame:
    """(tree, top) of every tree."""
    ended = [layer.where(F.col("n") <= BLOCK).select("tree", F.element_at("log", -1).alias("top")) for layer in layers]
    return reduce(DataFrame.union, ended)


def ways_up(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, at, item, ends, siblings) of every leaf; ``above`` has (tree, ends, siblings) of every top."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree, block, n, items, log, ends, further = (batch.column(k) for k in range(7))
                leaves = items[row].values
                height = HEIGHT if n[row].as_py() > BLOCK else height_of(len(leaves))
                found, ways = siblings_in(log[row].as_py(), len(leaves), height)
                on_top = [(s["before"], s["after"]) for s in further[row].as_py()]
                shared = np.arange(len(found), len(found) + len(on_top))
                ways = np.hstack((ways, np.broadcast_to(shared, (len(leaves), len(on_top)))))
                sides = [pa.array([pair[k] for pair in found + on_top], pa.string()) for k in (0, 1)]
                chosen = pa.StructArray.from_arrays(sides, ["before", "after"]).take(pa.array(ways.ravel()))
                siblings = pa.ListArray.from_arrays(np.arange(len(leaves) + 1, dtype="int32") * ways.shape[1], chosen)
                same = pa.array(np.full(len(leaves), row))
                at = pa.array(block[row].as_py() * BLOCK + np.arange(len(leaves)))
                columns = [tree.take(same), at, leaves, ends.take(same), siblings]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "at", "item", "ends", "siblings"])

    found = None
    for layer in reversed(layers):
        blocks = layer.where(F.col("n") <= BLOCK).join(above, "tree")
        if found is not None:
            over = found.select("tree", F.col("at").alias("block"), "ends", "siblings")
            blocks = blocks.unionByName(layer.where(F.col("n") > BLOCK).join(over, ["tree", "block"]))
        blocks = blocks.select("tree", "block", "n", "items", "log", "ends", "siblings")
        schema = StructType([
            StructField("tree", StringType()),
            StructField("at", LongType()),
            StructField("item", blocks.schema["items"].dataType.elementType),
            blocks.schema["ends"],
            blocks.schema["siblings"],
        ])
        found = blocks.mapInArrow(extend, schema)
    return found


def proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """(row, top, root, siblings) of every row: the top of its group, the root of all, and what ``fold`` needs.

    ``leaf`` names the column with each row's digest.  The logs of all trees are written under the session's shared folder.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first
    item = F.struct(F.col(order).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    layers = write_logs(numbered(rows.select(tree.alias("tree"), item.alias("item")), f"{folder}/rows"), f"{folder}/rows")

    groups = tops_of(layers).select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("key"), F.col("top").alias("node")).alias("item"))
    over_groups = write_logs(numbered(groups, f"{folder}/groups"), f"{folder}/groups")
    root = tops_of(over_groups).select("tree", F.struct(F.col("top").alias("root")).alias("ends"), F.array().cast(SIBLINGS).alias("siblings"))
    ends = F.struct(F.col("item.node").alias("top"), "ends.root").alias("ends")
    above = written(ways_up(over_groups, root).select(F.col("item.key").alias("tree"), ends, "siblings"), folder, "tops")
    return ways_up(layers, above).select("item.row", "ends.top", "ends.root", "siblings")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings.  It differs from the dataset's if the leaf does."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digests(docs: DataFrame) -> DataFrame:
    """Prove every document, and check the text that was received for it (column ``received``) against the root.

    ``docs`` has doc_id, source, lang, n_chars, text and received.  A proof's digest is that of all its siblings.
    """
    leaf = lambda text: digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))
    rows = docs.select("doc_id", "source", leaf("text").alias("leaf"), leaf("received").alias("received"))
    proved = proofs(rows, "source", "doc_id", "leaf")
    joined = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    return proved.select(
        "row.doc_id",
        "row.leaf",
        F.col("top").alias("subroot"),
        "root",
        F.sha2(joined, 256).alias("proof_sha256"),
        fold(F.col("row.received"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
