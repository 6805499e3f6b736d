"""Usage kept current from landing files against the direct Python model on all of them."""

import datetime as dt
import os
import re

import pytest

from deptrail.plans import revisions
from deptrail.sources import tables
from tests import brute_force as bf

FIRST, LAST = dt.date(2011, 1, 1), dt.date(2016, 12, 31)


def _daily(rows, days):
    """{(package_id, day): count} by the direct model, zeros left out; and the packages' display names."""
    evs, packages = bf.events(bf.snapshots(rows))
    names, edges, counts = bf.vertices(packages, evs), bf.edges(bf.intervals(evs)), {}
    for day in days:
        t = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        for src, dst, a, b in edges:
            if dst != "null" and a <= t and (b is None or t < b):
                counts.setdefault((dst, day), set()).add(src)
    return {key: len(users) for key, users in counts.items()}, names


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    landed = tables.manifest_files(spark, os.path.join(data_dir, "sf0.01")).collect()
    return [(r.path, r.body, r.landed_at) for r in landed]


def _land(folder, rows):
    for path, body, _ in rows:
        file = folder / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revisions_turn_published_counts_into_current_ones(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [(r.path, r.body, r.landed_at) for r in tables.manifest_files(spark, root).collect()]
    days = [LAST - dt.timedelta(days=n) for n in range(365)]
    published, old_names = _daily([r for r in rows if r[2] < dt.datetime(2017, 1, 1)], days)
    current, names = _daily(rows, days)
    expected = {(names.get(key) or old_names[key], day, published.get((key, day), 0), current.get((key, day), 0))
                for key, day in published.keys() | current.keys() if published.get((key, day)) != current.get((key, day))}
    found = revisions.usage_revisions(spark, root).collect()
    assert {tuple(r)[:4] for r in found} == expected and len(found) == len(expected) > 0
    assert all(r.change == r.current_count - r.published_count for r in found)
