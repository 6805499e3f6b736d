"""Report queries against direct Python computations from the brute-force model."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from deptrail.plans import history as jobs
from deptrail.sources import tables
from tests import brute_force as bf

T = 1451606400


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def model(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = [(r.path, r.body, r.landed_at) for r in tables.manifest_files(spark, root).collect()]
    snaps = bf.snapshots(rows)
    evs, packages = bf.events(snaps)
    edges = bf.edges(bf.intervals(evs))
    verts = bf.vertices(packages, evs)
    return root, snaps, evs, packages, edges, verts


def live(edges, t=T):
    return [(s, d) for s, d, a, b in edges if a <= t and (b is None or t < b)]


def test_transitive_dependents(spark, model):
    root, _, _, _, edges, verts = model
    e = live(edges)
    into = defaultdict(set)
    for s, d in e:
        into[d].add(s)
    want = {}
    for v in into:
        seen, todo = set(), list(into[v])
        while todo:
            u = todo.pop()
            if u in seen:
                continue
            seen.add(u)
            todo.extend(into.get(u, ()))
        seen.discard(v)
        want[verts[v]] = (len(into[v]), len(seen))
    got = {r.package_id: (r.direct, r.transitive)
           for r in jobs.transitive_dependents(spark, root).collect()}
    assert got == want


def test_dependency_depth(spark, model):
    root, _, _, _, edges, verts = model
    into = defaultdict(set)
    for s, d in live(edges):
        into[d].add(s)
    want = {}
    for v in into:
        # Breadth-first over dependents: dist is the shortest chain length.
        dist, layer, hops = {}, set(into[v]), 1
        while layer:
            for u in layer:
                dist[u] = hops
            layer = {w for u in layer for w in into.get(u, ())} - set(dist)
            hops += 1
        dist.pop(v, None)
        if dist:
            want[verts[v]] = (max(dist.values()), len(dist))
    got = {r.package_id: (r.depth, r.reach) for r in jobs.dependency_depth(spark, root).collect()}
    assert got == want
    assert want


def test_dependency_components(spark, model):
    root, _, _, _, edges, _ = model
    nbr = defaultdict(set)
    for s, d in live(edges):
        nbr[s].add(d)
        nbr[d].add(s)
    want, done = {}, set()
    for v in nbr:
        if v in done:
            continue
        comp, todo = set(), [v]
        while todo:
            u = todo.pop()
            if u not in comp:
                comp.add(u)
                todo.extend(nbr[u])
        done |= comp
        for u in comp:
            want[u] = (min(comp), len(comp))
    got = {r.key: (r.component, r.size) for r in jobs.dependency_components(spark, root).collect()}
    assert got == want


def test_first_adoption_and_churn(spark, model):
    root, _, evs, _, _, _ = model
    first = {}
    adopters = defaultdict(set)
    churn = defaultdict(lambda: [0, set(), set()])
    for e in evs:
        if e["event"] == "new":
            k = bf.key_of(e["dependency"])
            adopters[k].add(e["repo_id"])
            cand = (e["time"], e["repo_id"])
            if k not in first or cand < first[k]:
                first[k] = cand
        month = dt.datetime.fromtimestamp(e["time"], dt.timezone.utc).date().replace(day=1)
        c = churn[(month, e["event"])]
        c[0] += 1
        c[1].add(e["repo_id"])
        c[2].add(e["dependency"])
    got = {r.key: (r.first_time, r.first_repo, r.adopters)
           for r in jobs.library_first_adoption(spark, root).collect()}
    assert got == {k: (v[0], v[1], len(adopters[k])) for k, v in first.items()}
    got = {(r.month, r.event): (r.events, r.repos, r.libraries)
           for r in jobs.dependency_churn_monthly(spark, root).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in churn.items()}


def test_top_libraries(spark, model):
    root, _, _, _, edges, verts = model
    t = int(dt.datetime(2016, 12, 31, tzinfo=dt.timezone.utc).timestamp())
    counts = {n: c for n, c in bf.usage_at(verts, edges, t).items() if c > 0}
    for k in (20, 1, 3, 7):
        want = {}
        for n, c in counts.items():
            rank = 1 + sum(1 for x in counts.values() if x > c)
            if rank <= k:
                want[n] = (rank, c)
        got = {r.package_id: (r.rank, r.usage_count)
               for r in jobs.top_libraries(spark, root, k=k).collect()}
        assert got == want


def _latest(snaps):
    best = {}
    for s in snaps.values():
        if s["status"] == "ok":
            repo, time_ms, commit = s["key"]
            k = (time_ms, commit)
            if repo not in best or k > best[repo][0]:
                best[repo] = (k, s)
    return {repo: s for repo, (_, s) in best.items()}


def test_runtime_dev_split_and_version_spread(spark, model):
    root, snaps, _, _, _, _ = model
    split = defaultdict(lambda: [set(), set()])
    versions = defaultdict(lambda: defaultdict(set))
    for repo, s in _latest(snaps).items():
        eff = dict(s["dev"])
        eff.update(s["deps"])
        for dep, ver in eff.items():
            split[dep][0 if dep in s["deps"] else 1].add(repo)
            versions[dep][ver].add(repo)
    got = {r.dependency: (r.runtime, r.dev) for r in jobs.runtime_dev_split(spark, root).collect()}
    assert got == {d: (len(v[0]), len(v[1])) for d, v in split.items()}
    want = {}
    for dep, by_version in versions.items():
        top = min(by_version, key=lambda v: (-len(by_version[v]), v))
        repos = set().union(*by_version.values())
        want[dep] = (len(by_version), len(repos), top)
    got = {r.dependency: (r.versions, r.repos, r.top_version)
           for r in jobs.version_spread(spark, root).collect()}
    assert got == want


def test_package_renames_and_fork_groups(spark, model):
    root, snaps, _, packages, _, _ = model
    per_repo = defaultdict(list)
    for s in snaps.values():
        if s["status"] == "ok":
            repo, time_ms, commit = s["key"]
            per_repo[repo].append((time_ms, commit, s["name"]))
    want = {}
    for repo, items in per_repo.items():
        items.sort()
        names = []
        for _, _, n in items:
            if n not in names:
                names.append(n)
        if len(names) > 1:
            renamed = next(t // 1000 for t, _, n in items if n != names[0])
            want[repo] = (names[0], names, len(names), renamed)
    got = {r.repo_id: (r.canonical, list(r.names), r.n_names, r.renamed_at)
           for r in jobs.package_renames(spark, root).collect()}
    assert got == want
    holders = defaultdict(list)
    for repo, p in packages.items():
        holders[p].append(repo)
    commits = defaultdict(lambda: defaultdict(set))
    for repo, items in per_repo.items():
        for _, c, _ in items:
            commits[packages[repo]][c].add(repo)
    want = {p: (sorted(rs), len(rs), sum(1 for c in commits[p].values() if len(c) >= 2))
            for p, rs in holders.items() if len(rs) >= 2}
    got = {r.package: (list(r.repos), r.n_repos, r.shared_commits)
           for r in jobs.fork_groups(spark, root).collect()}
    assert got == want


def test_graph_stats(spark, model):
    root, _, evs, packages, edges, verts = model
    got = jobs.graph_stats(spark, root)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint"] * 6
    [row] = got.collect()
    assert row.asDict() == {
        "repositories": len(packages),
        "packages": len(set(packages.values())),
        "vertices": len(verts),
        "edges": len(edges),
        "live_edges": len(live(edges)),
        "events": len(evs),
    }


def test_version_adoption_daily(spark, model):
    root, _, evs, _, _, verts = model
    groups = defaultdict(list)
    for e in evs:
        groups[(e["repo_id"], e["dependency"])].append(e)
    spans = []
    for es in groups.values():
        es.sort(key=lambda e: (e["time"], e["seq"], e["commit"]))
        for i, e in enumerate(es):
            end = es[i + 1]["time"] if i + 1 < len(es) else None
            if e["event"] != "removed" and (end is None or end > e["time"]):
                spans.append((bf.key_of(e["package"]), bf.key_of(e["dependency"]),
                              e["version"], e["time"], end))
    last = dt.date(2016, 12, 31)
    want = defaultdict(set)
    for i in range(30):
        day = last - dt.timedelta(days=i)
        t = (day - dt.date(1970, 1, 1)).days * 86400
        for src, dst, version, a, b in spans:
            if dst != "null" and a <= t and (b is None or t < b):
                want[(verts[dst], version, day)].add(src)
    want = {k: len(v) for k, v in want.items()}
    got_df = jobs.version_adoption_daily(spark, root)
    assert got_df.columns == ["package_id", "version", "usage_date", "usage_count"]
    got = {(r.package_id, r.version, r.usage_date): r.usage_count for r in got_df.collect()}
    assert got == want
    assert want
