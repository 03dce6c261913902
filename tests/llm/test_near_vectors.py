"""Links between embeddings, against all cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sellerscope.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, class int"


def plain_classes(vectors: dict[int, np.ndarray]) -> dict[int, tuple[int, int, bool]]:
    ids = list(vectors)
    unit = np.array([vectors[k] / np.linalg.norm(vectors[k]) for k in ids])
    links = unit @ unit.T >= near_vectors.SIMILAR
    least = np.array(ids)
    while True:
        new = np.where(links, least, 1 << 60).min(1)
        if (new == least).all():
            return {k: (int(n) - 1, int(c), k == c) for k, n, c in zip(ids, links.sum(1), least)}
        least = new


def made_up_vectors() -> dict[int, np.ndarray]:
    """Groups of near copies with cosines around the limit, equal vectors, and vectors of their own."""
    draw = np.random.default_rng(4)
    centers = draw.standard_normal((30, 24))
    near = [centers[k % 30] * (1 + k % 3) + draw.standard_normal(24) * 0.03 * (k % 9) for k in range(500)]
    vectors = {k + 10: v.astype("float32").astype("float64") for k, v in enumerate([*near, *draw.standard_normal((200, 24))])}
    return vectors | {5: vectors[40], 6: vectors[40], 900: vectors[600]}


@pytest.mark.parametrize("part, cell", [(4096, 2048), (40, 2048), (4096, 64)])
def test_links_equal_all_cosines(spark, monkeypatch, part, cell):
    monkeypatch.setattr(near_vectors, "PART", part)  # with 40, cells are cut into parts
    monkeypatch.setattr(near_vectors, "CELL", cell)  # with 64, there are more and smaller cells
    monkeypatch.setattr(near_vectors, "MISSED", 1e-9)
    vectors = made_up_vectors()
    rows = spark.createDataFrame([(k, v.tolist(), "x", 1) for k, v in vectors.items()], SCHEMA)
    found = near_vectors.near_vector_classes(rows).collect()
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == plain_classes(vectors)


def test_bounds_hold_for_every_pair():
    draw = np.random.default_rng(1)
    for length in (1, 3, 64, 1500):
        x = draw.standard_normal((50, length)) ** 3 + draw.standard_normal(length) * 4
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        similar = {(a, b) for a in range(50) for b in range(a + 1, 50) if x[a] @ x[b] >= near_vectors.SIMILAR}
        pairs = [(a, b, s) for found in near_vectors.possible_pairs(x) for a, b, s in zip(*found)]
        assert similar <= {(a, b) for a, b, _ in pairs} and {(a, b) for a, b, sure in pairs if sure} <= similar


def test_odd_vectors(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0], [1.0, 2.0, 0.0], [1.0, 2.0], [2.0, 4.0], [1.0, 2.0], [1e-30, 2e-30]]
    rows = spark.createDataFrame([(k, v, None, None) for k, v in enumerate(odd)] + [(None, [3.0, -1.0], None, None)] * 2, SCHEMA)
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors.near_vector_classes(rows).collect()), key=str)
    alone = [(k, 0, k, True) for k in range(7)]
    assert found == sorted([*alone, (7, 3, 7, True), *((k, 3, 7, False) for k in (8, 9, 10)), *[(None, 1, None, False)] * 2], key=str)
    assert near_vectors.near_vector_classes(rows.limit(0)).count() == 0
