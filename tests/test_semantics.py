"""Small made-up snapshot histories that pin down the change-log rules."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from deptrail import schemas
from deptrail.operators import graph, usage
from deptrail.plans.history import ManifestHistory

LANDED = dt.datetime(2017, 1, 1)


def envelope(manifest_text: str, source="codehost", wrap=True) -> str:
    b64 = base64.b64encode(manifest_text.encode("utf-8")).decode()
    if wrap:
        b64 = "\n".join(b64[i:i + 60] for i in range(0, len(b64), 60)) + "\n"
    return json.dumps({"name": "package.json", "content": b64, "encoding": "base64",
                       "source": source}, indent=2)


def manifest(name="pkg", deps=None, dev=None) -> str:
    doc = {"name": name}
    if deps is not None:
        doc["dependencies"] = deps
    if dev is not None:
        doc["devDependencies"] = dev
    return json.dumps(doc)


def path(repo, t, commit):
    return f"{repo}/package_{t * 1000}_{commit}.json"


def history(spark, rows):
    df = spark.createDataFrame([(p, b, LANDED) for p, b in rows], schemas.MANIFEST_FILES)
    return ManifestHistory(df)


def events_of(h):
    return sorted((r.repo_id, r.seq, r.dependency, r.event, r.version, r.time, r.package)
                  for r in h.events.collect())


def test_statuses_of_odd_files(spark):
    # Made up for the test: each file carries one kind of damage.
    rows = [
        (path("o/r", 10, "c1"), envelope(manifest(deps={"a": "1"}))),
        ("o/r/package_x_c2.json", envelope(manifest())),
        (path("o/r", 30, "c3"), '"{}"'),
        (path("o/r", 40, "c4"), '{"name": "package.json", "content": "abc'),
        (path("o/r", 50, "c5"), '{"name": "package.json"}'),
        (path("o/r", 60, "c6"), '{"content": "not*base64*"}'),
        (path("o/r", 70, "c7"), envelope('{"name": "p", "dependencies": {"a": "1",}}')),
        (path("o/r", 80, "c8"), envelope(manifest(deps=["a"]))),
        (path("o/r", 90, "c9"), envelope(manifest(deps={"a": 1}))),
        (path("o/r", 100, "c10"), envelope(manifest(deps="a"))),
        (path("o/r", 110, "c11"), envelope(manifest(deps=[], dev=None))),
        (path("o/r", 120, "c12"), envelope('{"name": "p", "dependencies": {"a": "1", "a": "2"}}')),
        (path("o/r", 130, "c13"), envelope(manifest(deps={"a": "1"}), wrap=False)),
    ]
    h = history(spark, rows)
    got = {r.path.split("_")[-1]: r.status for r in h.statuses.collect()}
    assert got == {"c1.json": "ok", "c2.json": "bad_path", "c3.json": "deleted",
                   "c4.json": "bad_envelope", "c5.json": "no_content", "c6.json": "bad_base64",
                   "c7.json": "bad_json", "c8.json": "bad_dependencies",
                   "c9.json": "bad_dependencies", "c10.json": "bad_dependencies",
                   "c11.json": "ok", "c12.json": "ok", "c13.json": "ok"}
    maps = {r.commit: dict(r.dependencies) for r in h.manifests.filter("status = 'ok'").collect()}
    assert maps["c11"] == {} and maps["c12"] == {"a": "2"}


def test_change_log_rules(spark):
    # Made up for the test: one repository's history with every kind of change.
    repo = "own/lib"
    rows = [
        (path(repo, 100, "b"), envelope(manifest("first", deps={"x": "1"}, dev={"y": "1", "x": "0"}))),
        # Same second as the one above, later by commit id.
        (path(repo, 100, "c"), envelope(manifest("first", deps={"x": "1", "y": "1"}))),
        (path(repo, 200, "d"), envelope("{broken")),
        (path(repo, 300, "e"), envelope(manifest("renamed", deps={"x": "2", "z": "1"}))),
        (path(repo, 400, "f"), '"{}"'),
        (path(repo, 500, "g"), envelope(manifest("renamed", deps={}))),
        # Another owner, same repository name: a separate history.
        (path("other/lib", 150, "h"), envelope(manifest("second", dev={"x": "9"}))),
    ]
    got = events_of(history(spark, rows))
    assert got == sorted([
        (repo, 1, "x", "new", "1", 100, "first"),
        (repo, 1, "y", "new", "1", 100, "first"),
        # y moved from dev to runtime at the same version: no event at seq 2.
        (repo, 3, "x", "updated", "2", 300, "first"),
        (repo, 3, "y", "removed", "1", 300, "first"),
        (repo, 3, "z", "new", "1", 300, "first"),
        # The deletion marker is skipped, not a removal of everything.
        (repo, 4, "x", "removed", "2", 500, "first"),
        (repo, 4, "z", "removed", "1", 500, "first"),
        ("other/lib", 1, "x", "new", "9", 150, "second"),
    ])


def test_input_order_does_not_matter(spark):
    # Made up for the test.
    repo = "o/r"
    rows = [(path(repo, t, f"c{t}"), envelope(manifest(deps={"a": str(t)}))) for t in range(1, 40)]
    h1 = history(spark, rows)
    h2 = history(spark, list(reversed(rows)))
    assert events_of(h1) == events_of(h2)
    assert len(events_of(h1)) == 39


def _events_df(spark, evs):
    rows = [("r", "p", "src", "d", "1", kind, t, f"c{i}", i + 1) for i, (kind, t) in enumerate(evs)]
    return spark.createDataFrame(
        rows, "repo_id string, package string, source string, dependency string, version string, "
              "event string, time bigint, commit string, seq int")


@pytest.mark.parametrize("evs,probes,want", [
    ([("new", 10), ("removed", 20)], [9, 10, 19, 20], [0, 1, 1, 0]),
    ([("new", 10), ("updated", 20), ("updated", 30)], [15, 25, 35], [1, 1, 1]),
    ([("new", 10), ("updated", 20), ("removed", 30)], [15, 25, 35], [1, 1, 0]),
    ([("new", 10), ("removed", 20), ("new", 30)], [15, 25, 35], [1, 0, 1]),
    ([("removed", 10)], [5, 15], [0, 0]),
    ([("add", 10)], [5, 15], [0, 1]),
])
def test_counts_from_events(spark, evs, probes, want):
    ev = _events_df(spark, evs)
    edges = graph.stitch_edges(graph.usage_intervals(ev))
    vertices = graph.package_vertices(ev.select("package"), ev)
    got = []
    for t in probes:
        rows = {r.package_id: r.usage_count for r in usage.usage_as_of(vertices, edges, t).collect()}
        got.append(rows["d"])
    assert got == want


def test_daily_equals_instant_and_ignores_session_zone(spark):
    evs = [("new", 86400 * 3 + 5), ("removed", 86400 * 6), ("new", 86400 * 7 - 1)]
    ev = _events_df(spark, evs)
    edges = graph.stitch_edges(graph.usage_intervals(ev))
    vertices = graph.package_vertices(ev.select("package"), ev)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        daily = {(r.package_id, r.usage_date): r.usage_count
                 for r in usage.daily_usage(vertices, edges, "1970-01-10", 10).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for day in range(0, 10):
        d = dt.date(1970, 1, 1) + dt.timedelta(days=day)
        at = {r.package_id: r.usage_count
              for r in usage.usage_as_of(vertices, edges, day * 86400).collect()}
        assert daily[("d", d)] == at["d"]
        assert daily[("p", d)] == 0
    assert usage.daily_usage(vertices, edges, "1970-01-10", 0).count() == 0


def test_keys_merge_spellings_and_drop_null(spark):
    rows = [("r1", "Foo-Bar", "lib", "1", "new", 10, "a", 1),
            ("r2", "foobar", "lib", "1", "new", 10, "b", 1),
            ("r3", "null", "lib", "1", "new", 10, "c", 1)]
    ev = spark.createDataFrame(
        [(r, p, "s", d, v, e, t, c, q) for r, p, d, v, e, t, c, q in rows],
        "repo_id string, package string, source string, dependency string, version string, "
        "event string, time bigint, commit string, seq int")
    edges = graph.stitch_edges(graph.usage_intervals(ev))
    vertices = graph.package_vertices(ev.select("package"), ev)
    got = {r.package_id: r.usage_count for r in usage.usage_as_of(vertices, edges, 20).collect()}
    # Foo-Bar and foobar are one dependent; the package named null still depends on lib.
    assert got == {"Foo-Bar": 0, "lib": 2}
    assert vertices.filter(F.col("key") == "null").count() == 1


def test_long_chain_is_one_component(spark):
    from deptrail.operators import graph
    # Neighbours are far apart in key order, so no round can walk along the chain.
    chain = spark.range(1999).selectExpr("id * 777 % 2003 as src", "(id + 1) * 777 % 2003 as dst")
    got = graph.connected_components(chain).select("component", "size").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 2000)]


def test_graph_loops_run_until_nothing_changes(spark):
    from deptrail.operators import graph
    chain = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string")
    got = {r.key: (r.direct, r.transitive) for r in graph.transitive_dependents(chain).collect()}
    assert got == {"b": (1, 1), "c": (1, 2), "d": (1, 3)}
    comps = {r.key: (r.component, r.size) for r in graph.connected_components(chain).collect()}
    assert comps == {k: ("a", 4) for k in "abcd"}
    # A cycle back to the start adds no pair of a vertex with itself.
    loop = chain.unionByName(spark.createDataFrame([("d", "a")], "src string, dst string"))
    depth = {r.key: (r.depth, r.reach) for r in graph.dependency_depth(loop).collect()}
    assert depth == {k: (3, 3) for k in "abcd"}


def test_only_packages_with_dependents_are_searched(spark, monkeypatch):
    # app1 and app2 have no dependents; c1 to c3 form a cycle that leads to leaf.
    edges = [("app1", "c1"), ("app2", "c1"), ("app2", "leaf"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c3", "leaf"), ("leaf", "leaf")]
    searched, search = [], graph._reachable
    monkeypatch.setattr(graph, "_reachable", lambda pairs: searched.extend(pairs.collect()) or search(pairs))
    found = {(r.src, r.dst): r.hops for r in graph.reachable_pairs(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert {tuple(r) for r in searched} == set(edges[3:])
    assert found == {("app1", "c1"): 1, ("app1", "c2"): 2, ("app1", "c3"): 3, ("app1", "leaf"): 4,
                     ("app2", "c1"): 1, ("app2", "c2"): 2, ("app2", "c3"): 3, ("app2", "leaf"): 1,
                     ("c1", "c2"): 1, ("c1", "c3"): 2, ("c1", "leaf"): 3, ("c2", "c3"): 1, ("c2", "c1"): 2,
                     ("c2", "leaf"): 2, ("c3", "c1"): 1, ("c3", "c2"): 2, ("c3", "leaf"): 1}


def test_dependents_of_dependents_count_once_whatever_the_way(spark):
    # Both apps reach base twice: directly or through mid, and through top.
    edges = [("app1", "top"), ("app1", "base"), ("app2", "top"), ("app2", "mid"), ("top", "base"), ("mid", "base")]
    found = graph.transitive_dependents(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {tuple(r) for r in found} == {("top", 2, 2), ("mid", 1, 1), ("base", 3, 4)}
