"""Library reports against direct computations over whole tables and a made-up graph."""

import itertools
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from deptrail.operators import companions, graph
from deptrail.plans import libraries
from deptrail.plans.history import PROBE_INSTANT
from deptrail.sources import tables
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    snaps = bf.snapshots([(r.path, r.body, r.landed_at) for r in tables.manifest_files(spark, root).collect()])
    evs, packages = bf.events(snaps)
    histories = defaultdict(list)
    for path, s in sorted(snaps.items(), key=lambda item: (*(item[1]["key"] or ("", 0, ""))[:3], item[0])):
        if s["status"] == "ok":
            histories[s["key"][0]].append({bf.key_of(name) for name in {**s["dev"], **s["deps"]}} - {"null"})
    return root, evs, packages, bf.vertices(packages, evs), histories


def _pagerank(nodes, edges, damping=0.85):
    at = {node: i for i, node in enumerate(nodes)}
    n, out = len(nodes), defaultdict(list)
    for src, dst in edges:
        out[src].append(dst)
    step = np.full((n, n), 1 / n)
    for src, targets in out.items():
        step[:, at[src]] = 0
        for dst in targets:
            step[at[dst], at[src]] = 1 / len(targets)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


def test_importance_is_the_solution(spark, case):
    root, evs, _, names, _ = case
    edges = {(s, d) for s, d, a, b in bf.edges(bf.intervals(evs)) if a <= PROBE_INSTANT and (b is None or PROBE_INSTANT < b)}
    expected = _pagerank(list(names), edges)
    found = {r.package_id: r for r in libraries.library_importance(spark, root).collect()}
    assert set(found) == set(names.values()) and abs(sum(r.score for r in found.values()) - 1) < 1e-9
    for key, name in names.items():
        assert abs(found[name].score - expected[key]) <= 1e-4 * expected[key]
        assert found[name].dependents == sum(dst == key for _, dst in edges)


def test_importance_of_cycles_loops_and_empty_graphs(spark):
    nodes = [f"v{i}" for i in range(12)]
    edges = [("v0", "v1"), ("v1", "v2"), ("v2", "v0"), ("v3", "v3"), ("v4", "v0"), ("v5", "v4"), ("v5", "v6")]
    vertices, pairs = spark.createDataFrame([(n,) for n in nodes], "key string"), spark.createDataFrame(edges, "src string, dst string")
    expected = _pagerank(nodes, edges)
    for row in graph.importance(vertices, pairs).collect():
        assert abs(row.score - expected[row.key]) <= 1e-4 * expected[row.key]
    assert graph.importance(vertices.limit(0), pairs.limit(0)).count() == 0
    assert {r.score for r in graph.importance(vertices, pairs.limit(0)).collect()} == {1 / 12}


def test_replacements(spark, case):
    root, _, packages, names, histories = case
    switched, dropped_by = defaultdict(set), defaultdict(set)
    for repo, sets in histories.items():
        for before, after in zip(sets, sets[1:]):
            for dropped in before - after:
                dropped_by[dropped].add(bf.key_of(packages[repo]))
                for taken in after - before:
                    switched[dropped, taken].add(bf.key_of(packages[repo]))
    expected = {(names[a], names[b], len(users), len(dropped_by[a]), len(users) / len(dropped_by[a]))
                for (a, b), users in switched.items()}
    found = libraries.library_replacements(spark, root).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_related_libraries(spark, case):
    root, _, packages, names, histories = case
    users, both = defaultdict(set), defaultdict(set)
    for repo, sets in histories.items():
        for key in sets[-1]:
            users[names[key]].add(bf.key_of(packages[repo]))
        for pair in itertools.combinations(sorted(names[key] for key in sets[-1]), 2):
            both[pair].add(bf.key_of(packages[repo]))
    expected = {(a, b, len(p), len(users[a]), len(users[b]), len(p) / (len(users[a]) + len(users[b]) - len(p)))
                for (a, b), p in both.items()}
    found = libraries.related_libraries(spark, root).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0


def test_long_lists_are_paired_in_parts(spark):
    # A made-up package that declares more libraries than one stride holds.
    deps = {f"lib{i:03}": "1" for i in range(2 * companions.STRIDE + 3)}
    latest = spark.createDataFrame([("p", deps), ("q", {"lib000": "1"}), ("r", {})], "package string, deps map<string,string>")
    found = {(r.a, r.b): (r.together, r.packages_a) for r in companions.together(latest).collect()}
    assert found == {pair: (1, 2 if pair[0] == "lib000" else 1) for pair in itertools.combinations(sorted(deps), 2)}


def test_recommendations_do_not_depend_on_the_parts_they_are_scored_in(spark, monkeypatch):
    # Made-up packages: p{i} declares lib{i} to lib{i + 4}, so a library goes with its neighbours.
    latest = [(f"o/r{i}", f"p{i}", {f"lib{j:02}": "1" for j in range(i, i + 5)}) for i in range(12)] + [("o/none", "none", {})]
    latest = spark.createDataFrame(latest, "repo_id string, package string, deps map<string,string>")
    names = [(f"lib{i:02}",) * 2 for i in range(16)] + [(f"p{i}",) * 2 for i in range(12)]
    names = spark.createDataFrame(names, "key string, name string")
    pairs = companions.together(latest).checkpoint()
    close = {frozenset((r.a, r.b)): Decimal(r.similarity).quantize(Decimal("1e-18"), ROUND_HALF_UP) for r in pairs.collect()}
    expected = set()
    for i in range(12):
        used = [f"lib{j:02}" for j in range(i, i + 5)]
        sums = {f"lib{j:02}": sum(close.get(frozenset((f"lib{j:02}", key)), 0) for key in used) for j in range(16)}
        scored = sorted((-sums[other].quantize(Decimal("1e-6"), ROUND_HALF_UP), other) for other in sums if other not in used and sums[other])
        expected |= {(f"o/r{i}", rank, other, float(-score)) for rank, (score, other) in enumerate(scored[:3], 1)}
    for entries, links in ((10**6, 10**6), (9, 7)):
        monkeypatch.setattr(companions, "SHARE_ENTRIES", entries)
        monkeypatch.setattr(companions, "PART_PAIRS", links)
        found = companions.recommended(latest, pairs, names, 3).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
