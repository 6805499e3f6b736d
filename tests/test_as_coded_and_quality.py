"""The original job's choices, the archive quality report and latest-snapshot usage,
against direct Python computations."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from deptrail.plans import histories
from deptrail.plans import history as jobs
from deptrail.sources import tables
from tests import brute_force as bf


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = [(r.path, r.body, r.landed_at) for r in tables.manifest_files(spark, root).collect()]
    return root, bf.snapshots(rows)


def as_coded(snaps):
    """(package -> dependency -> events in commit order) as the original job pairs snapshots."""
    by_repo = defaultdict(list)
    for path, s in snaps.items():
        if s["key"] is not None:
            repo, time_ms, commit = s["key"]
            eff = None
            if s["status"] == "ok":
                eff = dict(s["dev"])
                eff.update(s["deps"])
            by_repo[repo].append((time_ms, commit, path, s, eff))
    docs = defaultdict(lambda: defaultdict(list))
    for repo, items in by_repo.items():
        items.sort(key=lambda x: (x[0], x[1], x[2]))
        oks = [x for x in items if x[4] is not None]
        if not oks:
            continue
        package = oks[0][3]["name"]
        for i, (time_ms, commit, _, s, eff) in enumerate(items):
            if eff is None:
                continue
            if i == 0:
                prev = {}
            elif items[i - 1][4] is None:
                continue
            else:
                prev = items[i - 1][4]
            for dep in set(prev) | set(eff):
                old, new = prev.get(dep), eff.get(dep)
                if old == new:
                    continue
                kind = "new" if old is None else "removed" if new is None else "updated"
                docs[package][dep].append((commit, time_ms // 1000, kind, new if new is not None else old))
        docs[package]
    return docs


def test_histories_as_coded(spark, case):
    root, snaps = case
    docs = as_coded(snaps)
    want = {p: {d: sorted(evs, key=lambda e: (e[0], e[1], e[2], e[3])) for d, evs in deps.items()}
            for p, deps in docs.items()}
    got = {}
    for r in histories.build_histories_as_coded(spark, root).collect():
        got[r.name] = {d.name: [(u.commit, int(u.time), u.event, u.version) for u in d.usage]
                       for d in r.dependencies}
    assert got == want


def test_daily_usage_as_coded(spark, case):
    root, snaps = case
    docs = as_coded(snaps)
    ranges = []
    names = set()
    for package, deps in docs.items():
        names.add(package)
        for dep, evs in deps.items():
            names.add(dep)
            evs = sorted(evs, key=lambda e: (e[0], e[1], e[2], e[3]))
            if len(evs) == 1:
                pairs_out = [(evs[0][1], None)]
            else:
                pairs_out = []
                for (c1, t1, e1, v1), (c2, t2, e2, v2) in zip(evs, evs[1:]):
                    if e1 in ("new", "updated") and e2 == "updated":
                        pairs_out += [(t1, t2), (t2, None)]
                    elif e1 in ("new", "updated") and e2 == "removed":
                        pairs_out += [(t1, t2)]
                    elif e1 == "removed" and e2 == "removed":
                        pairs_out += [(t2, None)]
                    else:
                        pairs_out += [(t1, None)]
            for a, b in pairs_out:
                if b is None or b > a:
                    ranges.append((bf.key_of(package), bf.key_of(dep), a, b))
    verts = {}
    for n in names:
        k = bf.key_of(n)
        if k not in verts or n < verts[k]:
            verts[k] = n
    got = defaultdict(dict)
    for r in histories.daily_usage_as_coded(spark, root).collect():
        got[r.usage_date][r.package_id] = r.usage_count
    for day in (dt.date(2016, 12, 2), dt.date(2016, 12, 31)):
        t = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        counts = defaultdict(int)
        for s, d, a, b in ranges:
            if a <= t and (b is None or t < b):
                counts[d] += 1
        assert got[day] == {n: counts.get(k, 0) for k, n in verts.items() if k != "null"}


def test_latest_snapshot_usage(spark, case):
    root, snaps = case
    evs, packages = bf.events(snaps)
    verts = bf.vertices(packages, evs)
    best = {}
    for s in snaps.values():
        if s["status"] == "ok":
            repo, time_ms, commit = s["key"]
            if repo not in best or (time_ms, commit) > best[repo][0]:
                best[repo] = ((time_ms, commit), s)
    users = defaultdict(set)
    for repo, (_, s) in best.items():
        for dep in set(s["dev"]) | set(s["deps"]):
            if bf.key_of(dep) != "null":
                users[bf.key_of(dep)].add(bf.key_of(packages[repo]))
    got = {r.package_id: r.packages for r in jobs.latest_snapshot_usage(spark, root).collect()}
    assert got == {verts[k]: len(v) for k, v in users.items()}
