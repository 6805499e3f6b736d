"""Centroid clusters against plain integer arithmetic on small made-up vectors."""

import hashlib
import math
import random

import numpy as np

from deptrail.llm import centroid_clusters as clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, k, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            if members := [v for (_, v), (_, c) in zip(kept, found) if c == n]:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, c, d, hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, assign()))


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(5)
    # Few distinct values, so that many distances are equal.
    rows = [(i, [np.float32(rng.choice([-0.5, -0.25, 0.0, 0.3, 0.5])).item() for _ in range(64)]) for i in range(150)]
    rows += [(200 + i, rows[i % 3][1]) for i in range(40)]
    rows += [(300, None), (301, []), (302, [0.5] * 63), (303, [0.5] * 65), (304, [None] + [0.5] * 63),
             (305, [math.nan] + [0.5] * 63), (306, [-math.inf] + [0.5] * 63), (307, [-3.5e4, 9.25e3] * 32)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found = clusters.cluster_vectors(docs, k=12, rounds=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == _plain(rows, 12, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster)


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [0.5] * 64, None), (1, [0.5] * 64, None), (None, [-0.5] * 64, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = clusters.cluster_vectors(docs).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert clusters.cluster_vectors(docs.limit(0)).collect() == []


def test_planes_keep_every_bit():
    values = np.random.default_rng(6).integers(-clusters.LARGEST, clusters.LARGEST, (50, 64))
    for part in (values, values >> 20, values * 0, np.full((1, 64), -1)):
        planes = clusters.to_planes(part)
        assert (clusters.from_planes(planes) == part).all()
        assert (clusters.dot_products(planes, planes[:7]) == part @ part[:7].T).all()
