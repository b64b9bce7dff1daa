"""Near vectors against all cosines."""

from __future__ import annotations

import numpy as np

from cinelake.llm import lattice


def near(rows: list) -> dict:
    """Links and components by comparing all pairs."""
    ids = [r[0] for r in rows]
    good = [r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1]) for r in rows]
    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if good[i] and good[j] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[i].add(j)
                    links[j].add(i)
    low = list(ids)
    for _ in rows:
        low = [min([low[i], *(low[j] for j in links[i])]) for i in range(len(rows))]
    return {ids[i]: (len(links[i]), low[i], ids[i] == low[i]) for i in range(len(rows))}


def made_rows() -> list:
    draw = np.random.default_rng(2)
    rows = []
    for group in range(60):
        base = draw.standard_normal(24)
        for _ in range(group % 6 + 1):
            rows.append((base + 0.1 * draw.standard_normal(24)).tolist())
    rows += [rows[3]] * 4 + [[2 * x for x in rows[3]]]
    rows = [(1000 - i, v, i % 2 if i > 300 else 1) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0] * 8, [1.0] * 8]
    return rows + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, [1.0] * 8, None), (3001, [1.0] * 8, 0)]


def test_links_equal_all_cosines(spark, monkeypatch):
    rows = made_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS id")
    expected = near(rows)
    for chunk in (1500, 3, 2):
        monkeypatch.setattr(lattice, "CHUNK", chunk)
        found = {r.vec_id: tuple(r)[1:] for r in lattice.near_vectors(table, tables=6).collect()}
        assert found == expected
    assert lattice.near_vectors(table.limit(0)).count() == 0


def test_nearest_points_are_nearest():
    draw = np.random.default_rng(1)
    points = draw.standard_normal((500, 8)) * 2
    home = lattice.nearest_points(points)
    steps = lattice.shortest_vectors()
    assert len(steps) == 240 and ((steps**2).sum(axis=1) == 2).all()
    others = ((points[:, None] - home[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (((points - home) ** 2).sum(axis=1) <= others + 1e-9).all()
