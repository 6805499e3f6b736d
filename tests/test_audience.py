"""Reports on users, recommendations and renames against direct computations over whole tables."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from deptrail.operators import audience, companions
from deptrail.plans import libraries
from deptrail.sources import tables
from tests import brute_force as bf

DAY = 86_400


def _seconds(*day):
    return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    snaps = bf.snapshots([(r.path, r.body, r.landed_at) for r in tables.manifest_files(spark, root).collect()])
    evs, packages = bf.events(snaps)
    repos = defaultdict(list)
    for path, s in sorted(snaps.items(), key=lambda item: (*(item[1]["key"] or ("", 0, ""))[:3], item[0])):
        if s["status"] == "ok":
            repos[s["key"][0]].append((s["name"], {bf.key_of(name) for name in {**s["dev"], **s["deps"]}} - {"null"}))
    return root, evs, packages, bf.vertices(packages, evs), repos


def _retention(uses):
    """(at_risk, retained) by age, straight from the definition."""
    found = {}
    for age in range(30, max(length for length, _ in uses) // DAY + 1, 30):
        kept = 1.0
        for length in sorted({n for n, ended in uses if ended and n <= age * DAY}):
            kept *= 1 - sum(ended and n == length for n, ended in uses) / sum(n >= length for n, _ in uses)
        found[age] = (sum(n >= age * DAY for n, _ in uses), kept)
    return found


def _check_retention(rows, uses_of):
    expected = {(key, age): value for key, uses in uses_of.items() for age, value in _retention(uses).items()}
    assert len(rows) == len(expected) and {(r[0], r[1]) for r in rows} == set(expected)
    for key, age, at_risk, retained in rows:
        assert at_risk == expected[key, age][0] and math.isclose(retained, expected[key, age][1], abs_tol=1e-9)


def test_retention(spark, case):
    root, evs, _, names, _ = case
    end, uses = _seconds(2017, 1, 1), defaultdict(list)
    for _, dst, start, stop in bf.edges(bf.intervals(evs)):
        if dst != "null" and start < end:
            uses[names[dst]].append((min(stop or end, end) - start, stop is not None and stop <= end))
    _check_retention([tuple(r) for r in libraries.library_retention(spark, root).collect()], uses)


def test_retention_at_the_edges_of_a_step(spark):
    # Lengths on, just before and just after a step; several at once; a long gap; one use after the end.
    end, month = 1000 * DAY, 30 * DAY
    lengths = [(month, True), (month, True), (month - 1, True), (month + 1, False), (7 * month, True), (7 * month, False)]
    rows = [("s", "a", end - n - (DAY if ended else 0), end - DAY if ended else None) for n, ended in lengths]
    rows += [("s", "b", end - 5, None), ("s", "a", end, None), ("s", "null", 0, None)]
    edges = spark.createDataFrame(rows, "src string, dst string, valid_from long, valid_to long")
    _check_retention([tuple(r) for r in audience.retention(edges, end).collect()], {"a": lengths, "b": [(5, False)]})
    assert audience.retention(edges.limit(0), end).count() == 0


def test_active_users(spark, case):
    root, evs, _, names, _ = case
    pushed = {(r.repo, r.month) for r in audience.pushed_months(tables.activity_lines(spark, root)).collect()}
    by_repo = defaultdict(list)
    for event in evs:
        by_repo[event["repo_id"]].append(event)
    months = [dt.date(year, month, 1) for year in (2015, 2016) for month in range(1, 13)]
    users, active = defaultdict(set), defaultdict(set)
    for repo, own in by_repo.items():
        for package, dependency, start, stop in bf.intervals(own):
            for month, after in zip(months, [*months[1:], dt.date(2017, 1, 1)]):
                t = _seconds(after.year, after.month, 1)
                if bf.key_of(dependency) != "null" and start <= t and (stop is None or t < stop):
                    users[names[bf.key_of(dependency)], month].add(bf.key_of(package))
                    if (repo.lower(), month) in pushed:
                        active[names[bf.key_of(dependency)], month].add(bf.key_of(package))
    expected = {(*key, len(found), len(active[key])) for key, found in users.items()}
    rows = libraries.active_usage_monthly(spark, root).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_pushed_months(spark):
    def event(i, created, repo="A/b", kind="PushEvent"):
        return json.dumps({"id": str(i), "type": kind, "repo": {"name": repo}, "created_at": created})

    # Made-up archive lines: an offset that moves an event into the month before, a later copy, other kinds.
    lines = [event(1, "2015-02-01T01:00:00+02:00"), event(2, "2015-03-05T00:00:00Z", "c/d"), event(2, "2015-04-05T00:00:00Z", "c/d"),
             event(3, "2015-05-05T00:00:00Z", kind="ForkEvent"), "{broken", event(4, "2015-01-09T00:00:00Z", "a/B")]
    rows = spark.createDataFrame([("2015-02-01-1.json.gz", i, line) for i, line in enumerate(lines, 1)]
                                 + [("2015-02-01-1.json.gz.tmp", 1, event(9, "2015-09-09T00:00:00Z"))], "file string, line_no int, line string")
    found = [tuple(r) for r in audience.pushed_months(rows).collect()]
    assert sorted(found) == [("a/b", dt.date(2015, 1, 1)), ("c/d", dt.date(2015, 3, 1))]


def test_recommendations(spark, case):
    root, _, packages, names, repos = case
    key_of_name = {name: key for key, name in names.items()}
    near = defaultdict(dict)
    for r in libraries.related_libraries(spark, root).collect():
        a, b = key_of_name[r.library_a], key_of_name[r.library_b]
        near[a][b] = near[b][a] = r.similarity
    expected = {}
    for repo, snaps in repos.items():
        used, scores = snaps[-1][1], defaultdict(float)
        for key in used:
            for other, similarity in near[key].items():
                scores[other] += similarity
        ranked = sorted((-round(score, 6), names[key]) for key, score in scores.items()
                        if key not in used and key != bf.key_of(packages[repo]))
        expected |= {(repo, rank): (name, -score) for rank, (score, name) in enumerate(ranked[:10], 1)}
    rows = libraries.recommended_libraries(spark, root).collect()
    assert {(r.repo_id, r.rank): (r.package_id, r.score) for r in rows} == expected and len(rows) == len(expected) > 0


def test_communities(spark):
    # Two made-up families, and a library that nobody shares.
    sets = [["a", "b", "c"]] * 3 + [["a", "b"]] + [["x", "y"]] * 2 + [["c", "x"], ["lone"]]
    latest = spark.createDataFrame([(f"p{i}", dict.fromkeys(s, "1")) for i, s in enumerate(sets)], "package string, deps map<string,string>")
    found = companions.communities(companions.together(latest)).collect()
    assert {(r.key, r.core, r.members, r.packages) for r in found} == {
        ("a", "a", 3, 4), ("b", "a", 3, 4), ("c", "a", 3, 4), ("x", "x", 2, 3), ("y", "x", 2, 2)}


def test_communities_cover_libraries_used_together(spark, case):
    root, _, _, names, _ = case
    rows = libraries.library_communities(spark, root).collect()
    tied = {name for r in libraries.related_libraries(spark, root).filter("together >= 2").collect() for name in (r.library_a, r.library_b)}
    assert {r.package_id for r in rows} == tied and len(rows) == len(tied)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.community] += 1
    assert all(r.members == sizes[r.community] >= 2 and r.community in tied for r in rows)


def test_usage_through_renames(spark, case):
    root, evs, _, names, repos = case
    forks = {"/".join(r.path.split("/")[:2]) for r in tables.repositories(spark, root).filter("fork").collect()}
    library = {}

    def first(key):
        while library.get(key, key) != key:
            key = library[key]
        return key

    for repo, snaps in repos.items():
        keys = [key for key in (bf.key_of(name) for name, _ in snaps) if key not in ("unknown", "null")]
        if repo not in forks:
            for old, new in zip(keys, keys[1:]):
                library[first(old)] = first(new)
    shown = {}
    for key, name in names.items():
        shown[first(key)] = min(name, shown.get(first(key), name))
    edges = [(first(src), first(dst), start, stop) for src, dst, start, stop in bf.edges(bf.intervals(evs))]
    rows = libraries.usage_through_renames(spark, root)
    assert rows.count() == 365 * sum(key != "null" for key in shown)
    for day in (dt.date(2016, 1, 2), dt.date(2016, 6, 15), dt.date(2016, 12, 31)):
        found = {r.package_id: r.usage_count for r in rows.filter(F.col("usage_date") == F.lit(day)).collect()}
        assert found == bf.usage_at(shown, edges, _seconds(day.year, day.month, day.day))


def test_names_of_one_package_are_one_library(spark):
    # Made-up snapshots: a rename and back, one over a missing name, one in a fork.
    snapshots = spark.createDataFrame(
        [("o/a", 0, 1, "old"), ("o/a", 0, 2, "unknown"), ("o/a", 1, 3, "New-Name"), ("o/b", 0, 1, "newname"), ("o/b", 0, 2, "newest"),
         ("o/fork", 0, 1, "old"), ("o/fork", 0, 2, "mine"), ("o/c", 0, 1, "same"), ("o/c", 0, 2, "Same")],
        "repo_id string, _spread int, seq int, name string")
    repositories = spark.createDataFrame([("o/fork/repo.json", True), ("o/a/repo.json", False)], "path string, fork boolean")
    renamed = audience.renamed_keys(snapshots, repositories)
    assert {r.key for r in renamed.collect()} == {"old", "newname", "newest"} and renamed.select("library").distinct().count() == 1
    vertices = spark.createDataFrame([("old", "old"), ("newest", "Newest"), ("app", "app")], "key string, name string")
    edges = spark.createDataFrame([("app", "old", 0, 10), ("app", "newest", 5, None)], "src string, dst string, valid_from long, valid_to long")
    shown, merged = audience.under_one_name(vertices, edges, renamed)
    assert {r.name for r in shown.collect()} == {"Newest", "app"}
    assert [(r.src, r.valid_from, r.valid_to) for r in merged.collect()] == [("app", 0, None)]
