"""Embedding operators against brute force over random vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from profitloom.llm import near_vectors, permutation_index

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_groups_and_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 12)).astype(np.float32)
    x[100:200] = x[:100] * 3 + rng.normal(size=(100, 12)) * 0.1
    x[250:260] = x[250]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    bad = [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1)]
    df = spark.createDataFrame(rows + bad + [(904, x[0].tolist(), None)], SCHEMA)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    group = np.arange(300)
    for _ in range(300):
        new = np.minimum(group, np.where(near, group, 999).min(axis=1))
        if (new == group).all():
            break
        group = new
    got = {r["vec_id"]: r for r in near_vectors.near_vector_groups(df).collect()}
    assert len(got) == 305
    for i in range(300):
        assert (got[i]["n_links"], got[i]["component_id"]) == (near[i].sum(), group[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))

    found = permutation_index.nearest_vectors(df, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    every = np.concatenate([x, x[:1]]).astype(float)
    ids = np.array([*range(300), 904])
    for q in (0, 100, 200):
        far = np.sqrt(((every - x[q].astype(float)) ** 2).sum(axis=1))
        want = [int(i) for i in ids[np.lexsort([ids, far])] if i != q][:10]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == want


def test_index_finds_most_true_neighbours_and_every_tie(spark):
    """More vectors than are measured for a query, so that the pivots decide; one vector that many rows share,
    repeated rows, a row without an id, and vectors of another length."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 16))
    x[3000:3400] = x[7]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += rows[:1] * 3 + rows[5:6] * 2 + [(None, x[40].tolist(), 0), (7000, [1.0, 2.0], 0), (7100, [1.0, 4.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("kept apart"))
    asked = (F.col("vec_id") % 100 == 0) | F.col("vec_id").isin(5, 7)
    found = {}
    for r in permutation_index.nearest_vectors(df, asked).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert [i for i, _ in found[7]] == list(range(3000, 3010)) and all(d == 0 for _, d in found[7])
    assert found[7000] == [(7100, 2.0)] and found[7100] == [(7000, 2.0)]
    every = np.array([v for _, v, _ in rows[:-2]])
    ids = np.array([-1 if i is None else i for i, _, _ in rows[:-2]])
    hits = total = 0
    for q in {*range(0, 6000, 100), 5} - {7}:
        far = np.sqrt(((every - x[q]) ** 2).sum(axis=1))
        want = [(i, d) for d, i in sorted(zip(far.tolist(), ids.tolist())) if i != q][:10]
        got = [(-1 if i is None else i, d) for i, d in found[q]]
        assert len(got) == 10 and got == sorted(got, key=lambda r: (r[1], r[0]))
        hits += len({i for i, _ in got} & {i for i, _ in want})
        total += 10
    assert hits >= 0.9 * total
    assert permutation_index.nearest_vectors(df.limit(0), asked).collect() == []
