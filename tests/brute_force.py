"""A slow, direct Python model of the snapshot-to-usage semantics, for tests.

It reads the same rows, decodes every file with the standard library and
walks each repository's history in plain loops, so that the Spark jobs can be
checked against an implementation that shares none of their code.
"""

from __future__ import annotations

import base64
import binascii
import json
import math
import re
from collections import defaultdict

PATH = re.compile(r"^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$")
OPEN = None


def _load(text):
    """Parse JSON keeping duplicate keys as lists of pairs; None when invalid."""
    try:
        return json.loads(text, object_pairs_hook=lambda p: ("__obj__", p))
    except (ValueError, RecursionError):
        return None


def _is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__"


def _get(obj, key):
    found = None
    for k, v in obj[1]:
        if k == key:
            found = (v,)
    return found


def index_file(path, body):
    m = PATH.match(path)
    key = None
    if m:
        key = (f"{m.group(1)}/{m.group(2)}", int(m.group(3)), m.group(4))
    parsed = _load(body)
    obj = _is_obj(parsed)
    source, content = "unknown", None
    if obj:
        s = _get(parsed, "source")
        if s is not None and isinstance(s[0], str):
            source = s[0]
        c = _get(parsed, "content")
        if c is not None and isinstance(c[0], str):
            content = c[0]
    if key is None:
        status = "bad_path"
    elif body.strip(" \t\n\r") == '"{}"':
        status = "deleted"
    elif not obj:
        status = "bad_envelope"
    elif content is None:
        status = "no_content"
    else:
        status = "ok"
    return key, source, content, status


def _section(value_holder):
    """(ok, dict) of a dependency section."""
    if value_holder is None or value_holder[0] is None:
        return True, {}
    v = value_holder[0]
    if isinstance(v, list) and len(v) == 0:
        return True, {}
    if _is_obj(v) and all(isinstance(x, str) for _, x in v[1]):
        d = {}
        for k, x in v[1]:
            d[k] = x
        return True, d
    return False, None


def decode(content):
    """(status, name, deps, dev) of a base64 manifest."""
    b64 = re.sub(r"\s", "", content)
    try:
        if len(b64) % 4:
            raise binascii.Error("length")
        data = base64.b64decode(b64, validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64", "unknown", None, None
    text = data.decode("utf-8", errors="replace")
    parsed = _load(text)
    if not _is_obj(parsed):
        return "bad_json", "unknown", None, None
    n = _get(parsed, "name")
    name = n[0] if n is not None and isinstance(n[0], str) else "unknown"
    ok1, deps = _section(_get(parsed, "dependencies"))
    ok2, dev = _section(_get(parsed, "devDependencies"))
    if not (ok1 and ok2):
        return "bad_dependencies", name, None, None
    return "ok", name, deps, dev


def snapshots(rows):
    """rows: iterable of (path, body, landed_at). Returns per path dict of decoded fields."""
    first = {}
    for path, body, landed in rows:
        k = (landed, body)
        if path not in first or k < first[path]:
            first[path] = k
    out = {}
    for path, (_, body) in first.items():
        key, source, content, status = index_file(path, body)
        name, deps, dev = "unknown", None, None
        if status == "ok":
            status, name, deps, dev = decode(content)
        out[path] = dict(key=key, source=source, status=status, name=name, deps=deps, dev=dev)
    return out


def events(snaps):
    """The change log as a list of dicts (repo_id, package, dependency, version, event, time, commit, seq)."""
    by_repo = defaultdict(list)
    for path, s in snaps.items():
        if s["status"] == "ok":
            repo, time_ms, commit = s["key"]
            eff = dict(s["dev"])
            eff.update(s["deps"])
            by_repo[repo].append((time_ms, commit, path, s, eff))
    out = []
    packages = {}
    for repo, items in by_repo.items():
        items.sort(key=lambda x: (x[0], x[1], x[2]))
        package = items[0][3]["name"]
        packages[repo] = package
        prev = {}
        for seq, (time_ms, commit, path, s, eff) in enumerate(items, start=1):
            t = time_ms // 1000
            for dep in set(prev) | set(eff):
                old, new = prev.get(dep), eff.get(dep)
                if old == new:
                    continue
                kind = "new" if old is None else "removed" if new is None else "updated"
                out.append(dict(repo_id=repo, package=package, source=s["source"], dependency=dep,
                                version=new if new is not None else old, event=kind, time=t,
                                commit=commit, seq=seq))
            prev = eff
    return out, packages


def key_of(name):
    return name.lower().replace(" ", "").replace("-", "")


def intervals(evs):
    groups = defaultdict(list)
    for e in evs:
        groups[(e["repo_id"], e["dependency"])].append(e)
    out = []
    for (repo, dep), es in groups.items():
        es.sort(key=lambda e: (e["time"], e["seq"], e["commit"]))
        for i, e in enumerate(es):
            if e["event"] == "removed":
                continue
            end = es[i + 1]["time"] if i + 1 < len(es) else OPEN
            if end is not None and end <= e["time"]:
                continue
            out.append((e["package"], dep, e["time"], end))
    return out


def edges(spans):
    groups = defaultdict(list)
    for package, dep, a, b in spans:
        groups[(key_of(package), key_of(dep))].append((a, math.inf if b is None else b))
    out = []
    for (s, d), xs in groups.items():
        xs.sort()
        cur_a, cur_b = xs[0]
        for a, b in xs[1:]:
            if a <= cur_b:
                cur_b = max(cur_b, b)
            else:
                out.append((s, d, cur_a, None if cur_b == math.inf else cur_b))
                cur_a, cur_b = a, b
        out.append((s, d, cur_a, None if cur_b == math.inf else cur_b))
    return out


def vertices(packages, evs):
    names = list(packages.values()) + [e["dependency"] for e in evs]
    v = {}
    for n in names:
        k = key_of(n)
        if k not in v or n < v[k]:
            v[k] = n
    return v


def usage_at(verts, es, t):
    counts = defaultdict(set)
    for s, d, a, b in es:
        if a <= t and (b is None or t < b):
            counts[d].add(s)
    return {name: len(counts.get(k, ())) for k, name in verts.items() if k != "null"}
