"""The snapshot-to-usage jobs against the direct Python model, on whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from deptrail.plans.history import ManifestHistory
from deptrail.sources import tables
from tests import brute_force as bf

FOLDERS = ["odd", "sf0.01"]


def _sorted(rows):
    """Sort tuples that may hold None (an open end) deterministically."""
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    raw = tables.manifest_files(spark, root)
    rows = [(r.path, r.body, r.landed_at) for r in raw.collect()]
    snaps = bf.snapshots(rows)
    evs, packages = bf.events(snaps)
    return root, ManifestHistory(raw), snaps, evs, packages


def test_statuses(case):
    _, h, snaps, _, _ = case
    got = {r.path: r.status for r in h.statuses.collect()}
    want = {p: s["status"] for p, s in snaps.items()}
    assert got == want


def test_decoded_names_and_maps(case):
    _, h, snaps, _, _ = case
    got = {r.path: (r.name, dict(r.dependencies or {}), dict(r.dev_dependencies or {}))
           for r in h.manifests.filter("status = 'ok'").collect()}
    want = {p: (s["name"], s["deps"], s["dev"]) for p, s in snaps.items() if s["status"] == "ok"}
    assert got == want


def test_change_log(case):
    _, h, _, evs, _ = case
    cols = ["repo_id", "package", "source", "dependency", "version", "event", "time", "commit", "seq"]
    got = sorted(tuple(r) for r in h.events.select(*cols).collect())
    want = sorted(tuple(e[c] for c in cols) for e in evs)
    assert got == want


def test_canonical_packages(case):
    _, h, _, _, packages = case
    got = {r.repo_id: r.package for r in h.packages.collect()}
    assert got == packages


def test_spans_and_edges(case):
    _, h, _, evs, _ = case
    spans = bf.intervals(evs)
    got = _sorted(tuple(r) for r in h.intervals.select("package", "dependency", "valid_from",
                                                        "valid_to").collect())
    assert got == _sorted(spans)
    got_edges = _sorted(tuple(r) for r in h.edges.select("src", "dst", "valid_from",
                                                         "valid_to").collect())
    assert got_edges == _sorted(bf.edges(spans))


@pytest.mark.parametrize("day", ["2016-01-01", "2016-12-02", "2016-12-31"])
def test_usage_at_midnight(case, day):
    import datetime as dt
    _, h, _, evs, packages = case
    t = int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())
    want = bf.usage_at(bf.vertices(packages, evs), bf.edges(bf.intervals(evs)), t)
    from deptrail.operators import usage
    got = {r.package_id: r.usage_count for r in usage.usage_as_of(h.vertices, h.edges, t).collect()}
    assert got == want
    daily = {r.package_id: r.usage_count
             for r in h.daily(day, 3).filter(F.col("usage_date") == F.lit(day).cast("date")).collect()}
    assert daily == want
