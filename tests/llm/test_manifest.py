"""Proofs of a dataset's rows, against trees that are built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sellerscope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, tree string"


def joined_digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*fields) -> str:
    return joined_digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([joined_digest(*below[k : k + 3]) for k in range(0, len(below), 3)])
    return levels


def siblings_of(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        begin = at - at % 3
        found += [node for k, node in enumerate(level[begin : begin + 3], begin) if k != at]
        at //= 3
    return found


@pytest.mark.parametrize("height", [7, 2, 1])
def test_proofs_equal_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)  # low blocks give trees of several layers
    monkeypatch.setattr(manifest, "BLOCK", 3**height)
    sizes = {None: 2, "": 1, "a": 4, "b": 40, "é": 10, "z": 27}
    rows = [(s, k) for s, n in sizes.items() for k in range(n)]
    rows = [(7 * k % 41 + 100 * i, s, None, k, f"é\n{k}" if k % 5 else None) for i, (s, k) in enumerate(rows)]
    rows.append((None, "b", "", None, ""))
    texts = [(*row, (row[4] or "").replace("\n", "") or row[4], "x") for row in rows]  # made-up changes to detect
    found = manifest.proof_digests(spark.createDataFrame(texts, SCHEMA)).collect()

    trees = {}
    for source in sizes:
        mine = sorted((r for r in rows if r[1] == source), key=lambda r: -1 if r[0] is None else r[0])
        trees[source] = (mine, levels_of([leaf_of(*row) for row in mine]))
    ordered = sorted(sizes, key=lambda s: b"" if s is None else b"=" + s.encode())
    over = levels_of([trees[source][1][-1][0] for source in ordered])
    expected = {}
    for place, source in enumerate(ordered):
        mine, levels = trees[source]
        for at, row in enumerate(mine):
            proof = joined_digest(*siblings_of(levels, at), *siblings_of(over, place))
            expected[row[0]] = (leaf_of(*row), levels[-1][0], over[-1][0], proof, "\n" not in (row[4] or ""))
    assert len(found) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected


def test_repeated_rows_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", 2, "ab" * 100_000, "ab" * 100_000, None)] * 4, SCHEMA)
    assert [row.verified for row in manifest.proof_digests(docs).collect()] == [True] * 4
    one = manifest.proof_digests(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == joined_digest()
    assert manifest.proof_digests(docs.limit(0)).count() == 0


def test_other_columns_come_along(spark):
    rows = spark.range(30).select(F.lit("g").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("node"), F.lit(1).alias("n"))
    found = manifest.proofs(rows, "tree", "id", "node")
    assert found.where(manifest.fold(F.col("row.node"), F.col("siblings")) == F.col("root")).select("row.*").columns == rows.columns
    assert found.count() == 30
