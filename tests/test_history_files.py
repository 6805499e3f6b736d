"""History-file jobs against a direct Python reading of every file layout."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from deptrail.plans import histories
from deptrail.sources import tables
from tests import brute_force as bf

INTEGER = re.compile(r"^-?[0-9]+$")


def documents_of(body):
    """Every top-level JSON value of a body, arrays expanded, in text order."""
    text = body.strip(" \t\n\r")
    if not text:
        return []
    if text.startswith("["):
        return json.loads(text)
    decoder, out, i = json.JSONDecoder(), [], 0
    while i < len(text):
        doc, end = decoder.raw_decode(text, i)
        out.append(doc)
        i = end
        while i < len(text) and text[i] in " \t\n\r":
            i += 1
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def docs(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    out = []
    for r in tables.history_files(spark, root).collect():
        for i, d in enumerate(documents_of(r.body)):
            out.append((r.path, i, d))
    return root, out


def test_scan_finds_every_document(spark, docs):
    root, want = docs
    got = sorted((r.path, r.doc_index, r.name) for r in histories.scan_histories(spark, root).collect())
    assert got == sorted((p, i, d.get("name")) for p, i, d in want)


def _num(t):
    return int(t) if isinstance(t, str) and INTEGER.match(t) else None


def test_merge(spark, docs):
    root, want_docs = docs
    merged = defaultdict(lambda: {"sources": [], "deps": defaultdict(list)})
    for _, _, d in want_docs:
        if d.get("name") is None:
            continue
        m = merged[d["name"]]
        m["sources"].append(d.get("source"))
        for dep in d.get("dependencies") or []:
            for ev in dep.get("usage") or []:
                m["deps"][dep.get("name")].append((ev, d.get("source")))
            m["deps"].setdefault(dep.get("name"), [])

    def key(ev):
        t = _num(ev.get("time"))
        return (t is None, t or 0, ev.get("commit") or "", ev.get("event") or "", ev.get("version") or "")

    want = {}
    for name, m in merged.items():
        deps = []
        first = None
        for dep in sorted(m["deps"], key=lambda x: (x is None, x or "")):
            evs = sorted(m["deps"][dep], key=lambda e: key(e[0]))
            for ev, src in evs:
                k = (key(ev), src or "")
                if first is None or k < first[0]:
                    first = (k, src)
            deps.append((dep, [(e.get("version"), e.get("event"), e.get("time"), e.get("commit"))
                               for e, _ in evs]))
        source = first[1] if first else min(s for s in m["sources"] if s is not None)
        want[name] = (source, deps)
    got = {}
    for r in histories.merge_histories(spark, root).collect():
        got[r.name] = (r.source, [(d.name, [(u.version, u.event, u.time, u.commit) for u in d.usage])
                                  for d in r.dependencies])
    assert got == want


def _graph(want_docs):
    """Display names by key and edges of the documents."""
    evs = []
    names = set()
    for path, i, d in want_docs:
        if d.get("name") is None:
            continue
        names.add(d["name"])
        for p, dep in enumerate(d.get("dependencies") or [], start=1):
            names.add(dep.get("name"))
            for s, ev in enumerate(dep.get("usage") or [], start=1):
                t = _num(ev.get("time"))
                if t is None:
                    continue
                kind = "new" if ev.get("event") == "add" else ev.get("event")
                evs.append(dict(package=d["name"], dependency=dep.get("name"), event=kind, time=t,
                                order=(t, ev.get("commit") or "", s, path, i, p)))
    groups = defaultdict(list)
    for e in evs:
        groups[(e["package"], e["dependency"])].append(e)
    spans = []
    for (pkg, dep), es in groups.items():
        es.sort(key=lambda e: e["order"])
        for k, e in enumerate(es):
            if e["event"] == "removed":
                continue
            end = es[k + 1]["time"] if k + 1 < len(es) else None
            if end is None or end > e["time"]:
                spans.append((pkg, dep, e["time"], end))
    edges = bf.edges([s for s in spans if s[0] is not None and s[1] is not None])
    verts = {}
    for n in names:
        if n is not None:
            k = bf.key_of(n)
            if k not in verts or n < verts[k]:
                verts[k] = n
    return verts, edges


def test_build_usage(spark, docs):
    root, want_docs = docs
    verts, edges = _graph(want_docs)
    got = defaultdict(dict)
    for r in histories.build_usage(spark, root).collect():
        got[r.usage_date][r.package_id] = r.usage_count
    for day in (dt.date(2016, 12, 2), dt.date(2016, 12, 15), dt.date(2016, 12, 31)):
        t = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        assert got[day] == bf.usage_at(verts, edges, t)


def test_dependencies_without_events_are_libraries(spark):
    events = [("1", "new", "never", "c")]
    docs = spark.createDataFrame([("f", 0, "app", "s", [("quiet", []), ("unreadable", events)]), ("f", 1, "bare", "s", None)],
                                 "path string, doc_index int, name string, source string, dependencies array<struct<name:string,"
                                 "usage:array<struct<version:string,event:string,time:string,commit:string>>>>")
    found = histories.build_usage_from(docs, "2016-12-31", 1).collect()
    assert {(r.package_id, r.usage_count) for r in found} == {("app", 0), ("bare", 0), ("quiet", 0), ("unreadable", 0)}


def test_stored_series_are_completed_once(spark, docs, tmp_path):
    root, want_docs = docs
    verts, edges = _graph(want_docs)
    users = defaultdict(list)
    for src, dst, a, b in edges:
        users[dst].append((src, a, b))
    stored, last = defaultdict(set), dt.date(2016, 12, 31)
    series = tables.usage_store(spark, root)
    for r in series.select("package_id", "usage_date").collect():
        stored[r.package_id].add(r.usage_date)
    want = set()
    for name, days in stored.items():
        key = bf.key_of(name)
        if key in verts and key != "null":
            for day in (min(days) + dt.timedelta(days=n) for n in range((last - min(days)).days + 1)):
                t = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
                if day not in days:
                    want.add((name, day, len({src for src, a, b in users[key] if a <= t and (b is None or t < b)})))
    got = histories.complete_usage_store(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0

    # A run that stopped midway has stored some of the rows.
    folder = str(tmp_path / "store")
    before = series.unionByName(spark.createDataFrame(got[::3], series.schema)).distinct()
    before.write.partitionBy("usage_date").parquet(folder)
    added = histories.complete_usage_store(spark, root, store_dir=folder).collect()
    assert sorted(map(tuple, added)) == sorted(map(tuple, set(got) - set(got[::3])))
    assert histories.complete_usage_store(spark, root, store_dir=folder).count() == 0


def test_history_edges_do_not_depend_on_piece_width(spark, docs):
    root, _ = docs
    results = []
    # One piece per second, per hour, per week, and a single piece per pair.
    for width in (1, 3600, 7 * 86400, 10 ** 15):
        _, edges = histories.history_graph(histories._docs(spark, root), bucket_seconds=width)
        results.append(sorted(map(tuple, edges.select("src", "dst", "valid_from", "valid_to")
                                  .collect()), key=str))
    assert results[0] and all(r == results[0] for r in results)
