"""Vector groups against all pairs in double precision."""

from __future__ import annotations

import numpy as np

from peakreel.llm import vectors
from peakreel.llm.vectors import link_vectors


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 40)
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        base = rng.normal(size=16) if i % 4 == 0 else base + rng.normal(size=16) * rng.choice([0.0, 0.15, 0.3])
        rows.append((i, base.astype(np.float32).tolist(), int(i > 150)))
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] + [1.0] * 15, 1), (904, rows[0][1], None), (905, [1.0, 2.0], 1), (906, [None] + [1.0] * 15, 1), (907, [2.0, 4.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:400]], np.float64)
    labels = np.array([r[2] for r in rows[:400]])
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    link = (cosine >= 0.93) & (labels[:, None] == labels) & ~np.eye(400, dtype=bool)
    root = np.arange(400)
    for _ in range(400):
        root = np.minimum(root, np.where(link, root, 400).min(1))
    want = {i: (int(link[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(400)}
    want |= {i: (0, i, True) for i in (900, 901, 902, 903, 904, 906)} | {905: (1, 905, True), 907: (1, 905, False)}
    assert got == want
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
