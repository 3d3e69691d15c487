from __future__ import annotations

import numpy as np
import pytest

from formshift.llm import vector_dedup
from formshift.llm.vector_dedup import cells_of, find_near_vectors, spherical_kmeans

VECTORS = "vec_id long, embedding array<double>, label int"


def _brute(rows, similarity=0.98):
    def unit(vector):
        if not vector or any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            return None
        scaled = np.array(vector) / max(map(abs, vector))
        return scaled / np.linalg.norm(scaled)

    units, group, links = [unit(v) if label is not None else None for _, v, label in rows], list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) and a @ b >= similarity:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(row[0] for row, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return sorted((row[0], n, least[g], row[0] == least[g]) for row, n, g in zip(rows, links, group, strict=True))


def _bunches(seed, count, dims=8):
    """Vectors in bunches of every tightness, many of them on both sides of the threshold."""
    pick = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        if i % 6 == 0:
            middle, spread = pick.normal(size=dims), pick.choice([0, 0.02, 0.05, 0.08])
        rows.append((i, [float(x) for x in middle + spread * pick.normal(size=dims)], int(i % 5 == 0)))
    return rows


@pytest.mark.parametrize("cell, block", [(2048, 2048), (12, 2048), (40, 7), (2048, 16)])
def test_equals_brute_force_however_cells_fall(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_dedup, "CELL", cell)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = _bunches(5, 300) + [(1000 + i, _bunches(5, 1)[0][1], 1) for i in range(30)]
    found = find_near_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted(map(tuple, found.collect())) == _brute(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 1.0], [1.0, 1.0], [1e300, 1e300],
               [1e-300, 1e-300], [1.0, 1.0, 0.0], [-1.0, -1.0], [1.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(50, [1.0, 1.0], None), (51, [1.0, 1.0], None), (52, [1.0, 1.0], 2)]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 AS node", "2 AS cells", "3 AS copies")
    assert sorted(map(tuple, find_near_vectors(table).collect())) == _brute(rows)
    repeated = spark.createDataFrame([(None, [1.0], 1), (7, [2.0], 1), (7, [2.0], 1)], VECTORS)
    assert sorted(map(tuple, find_near_vectors(repeated).collect()), key=repr) == [
        (7, 2, 7, False), (7, 2, 7, True), (None, 2, 7, False)]
    assert find_near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_one_of_two_similar_vectors_visits_the_other():
    pick = np.random.default_rng(2)
    rows = pick.normal(size=(4000, 64))
    rows = np.concatenate((rows, rows + 0.2 * np.linalg.norm(rows, axis=1, keepdims=True) / 8 * pick.normal(size=rows.shape)))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    cells = cells_of(rows, spherical_kmeans(rows[::3], 40), 0.98)
    similar = np.flatnonzero((rows[:4000] * rows[4000:]).sum(1) >= 0.98)
    assert len(similar) > 500
    assert all(cells[i][0] in cells[i + 4000] or cells[i + 4000][0] in cells[i] for i in similar)
    assert np.mean([len(c) for c in cells]) < 20
