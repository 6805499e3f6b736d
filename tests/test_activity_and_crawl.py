"""Activity and crawl queries against direct Python computations on whole tables."""

import datetime as dt
import json
import os
import re

import pytest

from deptrail.plans import crawl
from deptrail.sources import tables

ARCHIVE = re.compile(r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def usable(line):
    try:
        e = json.loads(line)
    except ValueError:
        return None
    if not isinstance(e, dict):
        return None
    repo = e.get("repo") if isinstance(e.get("repo"), dict) else {}
    created = instant(e.get("created_at"))
    if e.get("id") is None or e.get("type") is None or repo.get("name") is None or created is None:
        return None
    actor = e.get("actor") if isinstance(e.get("actor"), dict) else {}
    return str(e["id"]), e["type"], repo["name"], actor.get("login"), created


def complete(file):
    m = ARCHIVE.match(file)
    return bool(m) and 0 <= int(m.group(2)) <= 23


def unique_events(rows):
    best = {}
    for file, _, line in rows:
        if not complete(file):
            continue
        ev = usable(line)
        if ev is None:
            continue
        i, typ, repo, login, created = ev
        k = (created, typ, repo, login or "")
        if i not in best or k < best[i][0]:
            best[i] = (k, ev)
    return [v[1] for v in best.values()]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    rows = [(r.file, r.line_no, r.line) for r in tables.activity_lines(spark, root).collect()]
    return root, rows


def test_crawl_plan(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    requested = set()
    for r in tables.crawl_requests(spark, root).collect():
        name = r.repo.strip(" \t\n\r")
        if name.count("/") == 1:
            requested.add(name.lower())
    landed = set()
    for r in tables.manifest_files(spark, root).select("path").collect():
        m = re.match(r"^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$", r.path)
        if m:
            landed.add((f"{m.group(1)}/{m.group(2)}", m.group(4)))
    listed = {}
    for r in tables.commit_listings(spark, root).collect():
        repo = "/".join(r.path.split("/")[:2])
        t = instant(r.commit.committer.date if r.commit and r.commit.committer else None)
        ms = None if t is None else int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        key = (repo, r.sha)
        old = listed.get(key, None)
        listed[key] = ms if old is None else (old if ms is None else min(old, ms))
    want = {(repo, c): ms for (repo, c), ms in listed.items()
            if repo.lower() in requested and (repo, c) not in landed}
    got = {(r.repo_id, r.commit): r.time_ms for r in crawl.crawl_plan(spark, root).collect()}
    assert got == want


def test_scan_commits(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    want = {}
    for r in tables.commit_listings(spark, root).collect():
        repo = "/".join(r.path.split("/")[:2])
        t = instant(r.commit.committer.date if r.commit and r.commit.committer else None)
        ms = None if t is None else int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        old = want.get((repo, r.sha))
        if old is None:
            want[(repo, r.sha)] = [ms, 1]
        else:
            old[0] = ms if old[0] is None else (old[0] if ms is None else min(old[0], ms))
            old[1] += 1
    got = {(r.repo_id, r.commit): [r.time_ms, r.listings]
           for r in crawl.scan_commits(spark, root).collect()}
    assert got == want


def test_refresh_repositories(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    stored = {r.path: r for r in tables.repositories(spark, root).collect()}
    latest = {}
    for f in tables.repository_fetches(spark, root).collect():
        status = (f.meta.status or "") if f.meta else ""
        etag = f.meta.etag if f.meta else None
        k = (f.fetched_at, status.startswith("200"), etag or "")
        if f.path not in latest or k > latest[f.path][0]:
            latest[f.path] = (k, f)
    want = {}
    for path in set(stored) | set(latest):
        s = stored.get(path)
        f = latest.get(path, (None, None))[1]
        status = (f.meta.status or "") if f is not None and f.meta else ""
        if s is not None:
            if f is None or status.startswith("304") or not status.startswith("200") \
                    or (s.meta.etag if s.meta else None) == (f.meta.etag if f.meta else None):
                want[path] = ("kept", s.id)
            else:
                want[path] = ("replaced", f.id)
        elif status.startswith("200"):
            want[path] = ("inserted", f.id)
    got = {r.path: (r.action, r.id) for r in crawl.refresh_repositories(spark, root).collect()}
    assert got == want


def test_commit_snapshot_coverage_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = crawl.commit_snapshot_coverage(spark, root).collect()
    assert rows
    for r in rows:
        assert r.listed == r.landed + r.missing
        assert 0 <= r.valid <= r.landed <= r.listed
