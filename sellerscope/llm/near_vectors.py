"""Near duplicates among embeddings: vectors with a cosine of SIMILAR or more are linked.

Equal vectors are one node from the start.  Random planes cut the space into cells, several times over, and vectors that share a
cell in any of these cuts are compared.  The number of planes grows with the number of vectors, so cells do not, and the number
of cuts grows such that of pairs right at SIMILAR no more than MISSED share no cell.

Within a cell, vectors are rounded to 8-bit integers and compared tile by tile through matrix products, which are exact.  For
each vector the length of what rounding took away bounds how far a cosine can be off.  Only pairs whose bounds lie on both
sides of SIMILAR are computed again, in double precision.

Defined results for odd input: vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing;
vectors of different lengths never link; equal vectors link whatever their ids; a component without any id has a null id, and none
of its vectors is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.near_duplicates import components, written
from sellerscope.session import run_dir

SIMILAR = 0.95
#: Share of the pairs right at SIMILAR that may share no cell; of closer pairs it is less.
MISSED = 0.002
#: Vectors that a cell holds on average.
CELL = 2048
#: Vectors of a cell that one task compares with each other or with as many others.
PART = 4096
#: Rows of a matrix product.
TILE = 256
#: Rounded vectors are whole numbers, and sums of their products stay exact in single precision up to this length.
EXACT_LENGTH = (1 << 24) // 127**2


def plan_cuts(n: int) -> tuple[int, int]:
    """(planes in a cut, number of cuts) for ``n`` vectors."""
    planes = min(max(ceil(log2(max(n, 1) / CELL)), 1), 62)
    together = (1 - acos(SIMILAR) / pi) ** planes
    return planes, ceil(log(MISSED) / log(1 - together))


def cells_of(vectors: np.ndarray, planes: int, cuts: int) -> np.ndarray:
    """The cell of each vector in each cut, as an integer."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], cuts * planes))
    above = (vectors @ normals > 0).reshape(len(vectors), cuts, planes)
    return above @ (1 << np.arange(planes, dtype="int64"))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, what one step stands for, and the length of the rounding error, for each."""
    step = np.abs(vectors).max(1) / 127
    whole = np.rint(vectors / step[:, None]).astype("int8")
    return whole, step, np.linalg.norm(vectors - whole * step[:, None], axis=1) + 1e-12


def possible_pairs(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(a, b, sure) tile by tile: the pairs a < b of unit vectors that may reach SIMILAR, and whether they surely do."""
    whole, step, error = rounded(vectors)
    whole = whole.astype("float32" if vectors.shape[1] <= EXACT_LENGTH else "float64")
    for begin in range(0, len(vectors), TILE):
        rows = slice(begin, begin + TILE)
        cosine = (whole[rows] @ whole[begin:].T) * (step[rows, None] * step[begin:])
        off = error[rows, None] + (1 + error[rows, None]) * error[begin:]
        a, b = np.nonzero(np.triu(cosine + off >= SIMILAR, 1))
        yield a + begin, b + begin, (cosine - off)[a, b] >= SIMILAR


def cosines(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of pairs of unit vectors in double precision."""
    parts = [slice(at, at + 65_536) for at in range(0, len(a), 65_536)]
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", vectors[a[part]], vectors[b[part]]) for part in parts)])


def unit_vectors(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = rows.flatten().to_numpy(zero_copy_only=False).astype("float64").reshape(-1, length)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_in_block(block: pa.Table) -> pa.Table:
    """(node, n_links, leader) of the nodes in one block that are linked there: with how many vectors, and in which group."""
    length, cut = (block[name][0].as_py() for name in ("length", "cut"))
    part, copies = (block[name].to_numpy() for name in ("part", "copies"))
    vectors = unit_vectors(block["vector"], length)
    cells = block["cells"].combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    group, n_links = np.arange(len(vectors)), np.zeros(len(vectors), "int64")
    for a, b, sure in possible_pairs(vectors):
        # Each pair counts once: in the first cut in which it shares a cell, and where its parts meet.
        here = (part[a] != part[b]) | (block["low"][0] == block["high"][0])
        for earlier in range(cut):
            here &= cells[a, earlier] != cells[b, earlier]
        a, b, sure = a[here], b[here], sure[here]
        sure[~sure] = cosines(vectors, a[~sure], b[~sure]) >= SIMILAR
        a, b = a[sure], b[sure]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        for row, others in zip(*np.unique(a, return_index=True)) if len(a) else ():
            joined = np.unique(group[np.append(b[others : np.searchsorted(a, row, "right")], row)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    found = pa.array(np.flatnonzero(n_links))
    columns = [block["node"].take(found), pa.array(n_links).take(found), block["node"].take(pa.array(group).take(found))]
    return pa.Table.from_arrays(columns, ["node", "n_links", "leader"])


def node_key(vector: Column) -> Column:
    """A digest of a vector's components; null if the vector can't be compared."""

    def keys(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors:
            usable = vector.is_valid and len(vector.values) and not vector.values.null_count
            parts = vector.values.to_numpy().astype("float64") + 0.0 if usable else np.zeros(1)
            usable = np.isfinite(parts).all() and parts.any()
            found.append(blake2b(parts.tobytes(), digest_size=16).digest() if usable else None)
        return pa.array(found, pa.binary())

    return F.arrow_udf(keys, "binary")(vector)


def cells(vector: Column, planes: int, cuts: int) -> Column:
    """``cells_of`` each vector."""

    def find(vectors: pa.Array) -> pa.Array:
        lengths = np.array([len(v.values) for v in vectors])
        found = np.zeros((len(vectors), cuts), "int64")
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            found[at] = cells_of(unit_vectors(vectors.take(pa.array(at)), length), planes, cuts)
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype="int32") * cuts, found.ravel())

    return F.arrow_udf(find, "array<long>")(vector)


def near_vector_classes(rows: DataFrame, name: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    ``n_links`` counts the other vectors that are linked with it directly.  The component is named by the least id that links
    lead to, and ``kept`` marks the vector of that id.
    """
    folder = run_dir(rows.sparkSession, "near_vectors")
    keyed = rows.select(F.col(name).alias("vec_id"), F.col(vector).alias("vector"), node_key(F.col(vector)).alias("node"))
    planes, cuts = plan_cuts(rows.count())
    nodes = keyed.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    nodes = written(nodes.withColumn("cells", cells(F.col("vector"), planes, cuts)), folder, "nodes")

    placed = nodes.select("*", F.size("vector").alias("length"), F.posexplode("cells").alias("cut", "cell"))
    where = ["length", "cut", "cell"]
    sizes = placed.groupBy(*where).agg(F.count("*").alias("size")).where("size > 1")
    # A cell of more than PART vectors is cut into parts, and each two parts meet in a block.
    parts = F.ceil(F.col("size") / PART).cast("int")
    placed = placed.join(sizes, where).withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    placed = placed.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("size", "other")
    links = placed.groupBy(*where, "low", "high").applyInArrow(links_in_block, "node binary, n_links long, leader binary")
    links = written(links, folder, "links")

    classes = components(links.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")), f"{folder}/classes")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = nodes.select("node", "copies").join(counts, "node", "left").join(classes, "node", "left")
    linked = linked.where("copies > 1 or n_links is not null").select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("class", "node").alias("class")
    )
    linked = written(linked, folder, "linked")
    ids = keyed.join(linked, "node").groupBy("class").agg(F.min("vec_id").alias("component_id"))
    found = keyed.select("vec_id", "node").join(linked.join(ids, "class"), "node", "left")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
