"""Landed snapshot files: key them, decode their manifests, classify them.

A snapshot file sits at `<owner>/<repo>/package_<epoch ms>_<commit>.json` and
holds a JSON envelope whose `content` is the base64 text of a package
manifest. Repository, time and commit come only from the path. Every step is a
column expression over one row, so it runs where the data is read and only the
small decoded maps travel through later shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deptrail.functions.names import UNKNOWN
from deptrail.functions.once import evaluate_once
from deptrail.functions.paths import snapshot_key

# Classification of a landed file, in the order the checks apply.
STATUSES = ["bad_path", "deleted", "bad_envelope", "no_content",
            "bad_base64", "bad_json", "bad_dependencies", "ok"]

# Fields read from the envelope; variant keeps the JSON type so that only real
# strings are taken.
_ENVELOPE = "source variant, url variant, content variant"

# Fields read from the manifest. Sections are raw JSON text here, which any value
# has; their own parses tell objects and arrays from strings that look like them.
_MANIFEST = "name variant, dependencies string, devDependencies string"
_SECTION_MAPS = "dependencies map<string,variant>, devDependencies map<string,variant>"
_SECTION_ARRAYS = "dependencies array<variant>, devDependencies array<variant>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Standard base64 alphabet with at most two trailing pad characters.
_BASE64_SHAPE = r"^[A-Za-z0-9+/]*={0,2}$"

_EMPTY_MAP = "cast(map() as map<string,string>)"


# JSON white space.
_WHITE = " \t\n\r"


def _parse_objects(text: Column, fields: str) -> Column:
    """The objects of a text, with one more after them that shows that the parser got to its end.

    A parser stops after the first whole value. In an array it must read on,
    so a second object or other text behind the first is noticed.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{fields}>>", _STRICT_JSON)


def _one_object(objects: Column, trimmed: Column) -> Column:
    """True when the trimmed text, parsed by `_parse_objects`, is exactly one JSON object."""
    return F.coalesce((F.size(objects) == 2) & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def _json_string(v: Column) -> Column:
    """The value of a variant when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def index_snapshots(raw: DataFrame, spread: Column | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Key each landed file by repository, time and commit, and lift its envelope.

    One row per distinct path; a path landed several times keeps the row with
    the earliest `landed_at`, then the smallest body. Columns: path, repo_id,
    time_ms, time, commit, source, url, content, envelope_status.

    By default files are grouped by path. With `spread`, an integer column
    computed from the path (a time bucket), files are shuffled by (repo_id,
    spread) instead and the output keeps that partitioning and a `_spread`
    column, so later per-repository work needs no second shuffle and one huge
    repository is split over as many tasks as it has buckets.
    """
    key = snapshot_key(F.col("path"))
    landed = ["landed_at"] if "landed_at" in raw.columns else []
    keyed = raw.select("path", "body", *landed, key["ok"].alias("_ok"),
                       key["repo_id"].alias("repo_id"), key["time_ms"].alias("time_ms"),
                       key["time"].alias("time"), key["commit"].alias("commit"))
    group = ["path", "_ok", "repo_id", "time_ms", "time", "commit"]
    if spread is not None:
        # Bad paths have no repository; spread them by path hash instead.
        keyed = keyed.withColumn(
            "_spread", F.when(F.col("_ok"), spread).otherwise(F.pmod(F.hash("path"), F.lit(1024))))
        # Without a fixed count, adaptive execution may merge small partitions
        # while keeping the (repo_id, _spread) clustering later steps rely on.
        keyed = (keyed.repartition(partitions, "repo_id", "_spread") if partitions
                 else keyed.repartition("repo_id", "_spread"))
        group = ["repo_id", "_spread", "path", "_ok", "time_ms", "time", "commit"]
    first = F.min(F.struct(*landed, "body"))["body"]
    files = keyed.groupBy(*group).agg(first.alias("body"))
    parsed = evaluate_once(
        files,
        _envs=_parse_objects(F.col("body"), _ENVELOPE),
        _trimmed=F.btrim("body", F.lit(_WHITE)))
    is_object = _one_object(F.col("_envs"), F.col("_trimmed"))
    envelope = F.get("_envs", F.lit(0))
    fields = evaluate_once(
        parsed,
        _object=is_object,
        _source=_json_string(envelope["source"]),
        _url=_json_string(envelope["url"]),
        _content=_json_string(envelope["content"]))
    obj = F.col("_object")
    content = F.when(obj, F.col("_content"))
    status = (F.when(~F.col("_ok"), "bad_path")
              .when(F.col("_trimmed") == '"{}"', "deleted")
              .when(~obj, "bad_envelope")
              .when(content.isNull(), "no_content")
              .otherwise("ok"))
    extra = ["_spread"] if spread is not None else []
    return fields.select(
        "path", "repo_id", "time_ms", "time", "commit",
        F.coalesce(F.when(obj, F.col("_source")), F.lit(UNKNOWN)).alias("source"),
        F.when(obj, F.col("_url")).alias("url"), content.alias("content"),
        status.alias("envelope_status"), *extra,
    )


def _section(raw: Column, parsed: Column, array: Column) -> tuple[Column, Column]:
    """(valid, map) of one dependency section from its raw JSON text and its parses as map and array.

    Missing, null or `[]` is an empty map; an object whose values are all
    strings is its map, a repeated key keeping its last value; anything else
    is invalid.
    """
    all_strings = F.forall(F.map_values(parsed), lambda v: F.schema_of_variant(v) == "STRING")
    empty = raw.isNull() | F.coalesce(F.size(array) == 0, F.lit(False))
    valid = empty | (parsed.isNotNull() & all_strings)
    entries = F.map_entries(parsed)
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                               lambda x: x["key"] == e["key"]),
    )
    unique = F.when(F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed), entries
                    ).otherwise(last_wins)
    as_text = F.map_from_entries(F.transform(
        unique, lambda e: F.struct(e["key"].alias("key"),
                                   F.variant_get(e["value"], "$", "string").alias("value"))))
    value = F.when(empty, F.expr(_EMPTY_MAP)).when(valid, as_text)
    return valid, value


def decode_snapshots(index: DataFrame) -> DataFrame:
    """Decode every indexed file; status is the first problem of the file, else ok.

    Files whose envelope is not ok keep their envelope status and get no
    manifest. Columns: path, repo_id, time_ms, time, commit, source, name,
    status, dependencies, dev_dependencies (plus `_spread` when present).
    """
    env_ok = F.col("envelope_status") == "ok"
    b64 = F.when(env_ok, F.regexp_replace(F.col("content"), r"\s", ""))
    decoded = evaluate_once(index.drop("url"), _b64=b64)
    b64_ok = F.col("_b64").rlike(_BASE64_SHAPE) & ((F.length("_b64") % 4) == 0)
    data = F.when(b64_ok, F.try_to_binary(F.col("_b64"), F.lit("base64")))
    decoded = evaluate_once(decoded.drop("content"), _data=data)
    text = evaluate_once(decoded.drop("_b64"),
                         _text=F.make_valid_utf8(F.col("_data").cast("string")))
    parsed = evaluate_once(text, _objects=_parse_objects(F.col("_text"), _MANIFEST),
                           _trimmed=F.btrim("_text", F.lit(_WHITE)))
    manifest = F.get("_objects", F.lit(0))
    sections = evaluate_once(
        parsed,
        _json_ok=_one_object(F.col("_objects"), F.col("_trimmed")),
        _name=_json_string(manifest["name"]),
        _deps_raw=manifest["dependencies"],
        _dev_raw=manifest["devDependencies"],
        _maps=F.from_json("_text", _SECTION_MAPS, _STRICT_JSON),
        _arrays=F.when(F.concat_ws(" ", F.lit(""), manifest["dependencies"], manifest["devDependencies"])
                       .contains(" ["), F.from_json("_text", _SECTION_ARRAYS, _STRICT_JSON)))
    dep_ok, deps = _section(F.col("_deps_raw"), F.col("_maps.dependencies"), F.col("_arrays.dependencies"))
    dev_ok, dev = _section(F.col("_dev_raw"), F.col("_maps.devDependencies"), F.col("_arrays.devDependencies"))
    checked = evaluate_once(sections.drop("_text", "_objects", "_trimmed"), _dep_ok=dep_ok, _dev_ok=dev_ok)
    status = (F.when(~env_ok, F.col("envelope_status"))
              .when(F.col("_data").isNull(), "bad_base64")
              .when(~F.col("_json_ok"), "bad_json")
              .when(~(F.col("_dep_ok") & F.col("_dev_ok")), "bad_dependencies")
              .otherwise("ok"))
    staged = evaluate_once(checked, status=status)
    is_ok = F.col("status") == "ok"
    name = F.coalesce(F.when(F.col("_json_ok"), F.col("_name")), F.lit(UNKNOWN))
    extra = ["_spread"] if "_spread" in index.columns else []
    return staged.select(
        "path", "repo_id", "time_ms", "time", "commit", "source",
        name.alias("name"), "status",
        F.when(is_ok, deps).alias("dependencies"),
        F.when(is_ok, dev).alias("dev_dependencies"),
        "envelope_status", *extra,
    )


def decode_manifests(index: DataFrame) -> DataFrame:
    """Decode and parse the manifest of every envelope-ok snapshot.

    status is bad_base64, bad_json, bad_dependencies or ok. name is the
    manifest's string name, else `unknown`. The maps are set for ok rows only.
    """
    return (decode_snapshots(index).filter(F.col("envelope_status") == "ok")
            .drop("envelope_status", "_spread"))


def validate_snapshots(decoded: DataFrame) -> DataFrame:
    """One status per distinct path: the first problem the file has, else ok.

    Takes the output of `decode_snapshots`.
    """
    return decoded.select("path", "repo_id", "commit", "status")


def valid_snapshots(manifests: DataFrame) -> DataFrame:
    """The snapshots every diffing job uses: status ok."""
    return manifests.filter(F.col("status") == "ok")


def effective_dependencies(deps: Column, dev: Column) -> Column:
    """devDependencies overlaid by dependencies: the runtime version wins a clash."""
    return F.map_zip_with(dev, deps, lambda k, d, r: F.coalesce(r, d))


def declared_dependencies(manifests: DataFrame) -> DataFrame:
    """One row per valid snapshot and name of its effective dependency set.

    scope is `runtime` when the name is in `dependencies`, else `dev`.
    """
    scoped = F.map_zip_with(
        "dev_dependencies", "dependencies",
        lambda k, d, r: F.struct(F.coalesce(r, d).alias("version"),
                                 F.when(r.isNotNull(), "runtime").otherwise("dev").alias("scope")))
    return (valid_snapshots(manifests)
            .select("repo_id", "commit", "time", F.explode(scoped).alias("dependency", "_v"))
            .select("repo_id", "commit", "time", "dependency",
                    F.col("_v.version").alias("version"), F.col("_v.scope").alias("scope")))


def encode_snapshots(manifests: DataFrame) -> DataFrame:
    """Turn ok manifests back into crawler-format paths and envelopes.

    The manifest text is compact JSON with `name` (left out when unknown),
    `dependencies` and `devDependencies`; the envelope holds `source` and the
    base64 content wrapped every 60 characters as the crawler lands it.
    """
    ok = valid_snapshots(manifests)
    manifest = F.to_json(F.struct(
        F.when(F.col("name") != UNKNOWN, F.col("name")).alias("name"),
        F.col("dependencies").alias("dependencies"),
        F.col("dev_dependencies").alias("devDependencies"),
    ))
    b64 = F.base64(F.encode(manifest, "UTF-8"))
    wrapped = F.regexp_replace(b64, "(.{60})", "$1\n")
    envelope = F.to_json(F.struct(
        F.lit("package.json").alias("name"),
        F.lit("package.json").alias("path"),
        F.lit("file").alias("type"),
        wrapped.alias("content"),
        F.lit("base64").alias("encoding"),
        F.col("source").alias("source"),
    ))
    path = F.format_string("%s/package_%d_%s.json", F.col("repo_id"), F.col("time_ms"), F.col("commit"))
    return ok.select(path.alias("path"), envelope.alias("body"))
