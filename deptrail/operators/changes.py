"""Per-repository change log of declared dependencies.

Valid snapshots of a repository are numbered in commit order (time, then
commit id), each is paired with the valid one before it, and the two
effective dependency sets are compared in one pass: names only in the current
set are `new`, names only in the previous set are `removed` (with the old
version) and names in both with different version strings are `updated`.
Invalid and deleted snapshots are skipped, so a pair bridges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.operators.sequence import number_in_buckets, number_within
from deptrail.operators.snapshots import effective_dependencies, valid_snapshots

EVENT_COLUMNS = ["repo_id", "package", "source", "dependency", "version", "event",
                 "time", "commit", "seq"]

_EMPTY_MAP = "cast(map() as map<string,string>)"


def numbered_snapshots(manifests: DataFrame) -> DataFrame:
    """Valid snapshots with `seq` (1-based, by time_ms then commit) and the effective set.

    A standalone form for any manifest table; `ManifestHistory.numbered` does
    the same on its bucketed, checkpointed decode. Columns: repo_id, time_ms,
    time, commit, path, source, name, deps, seq.
    """
    ok = valid_snapshots(manifests).select(
        "repo_id", "time_ms", "time", "commit", "path", "source", "name",
        effective_dependencies(F.col("dependencies"), F.col("dev_dependencies")).alias("deps"))
    return number_within(ok, ["repo_id"], ["time_ms", "commit", "path"])


def pair_snapshots(numbered: DataFrame) -> DataFrame:
    """Each numbered snapshot with the commit and set of the valid one before it.

    Joined on (repo_id, seq - 1), so a hot repository spreads over all tasks.
    Adds prev_commit and prev_deps (NULL for seq 1).
    """
    prev = numbered.select("repo_id", (F.col("seq") + 1).alias("seq"),
                           F.col("commit").alias("prev_commit"),
                           F.col("deps").alias("prev_deps"))
    return numbered.join(prev, ["repo_id", "seq"], "left")


def canonical_packages(numbered: DataFrame) -> DataFrame:
    """Each repository's package name and source, from its first valid snapshot."""
    return (numbered.filter(F.col("seq") == 1)
            .select("repo_id", F.col("name").alias("package"), "source",
                    "time_ms", "commit"))


def dependency_events(pairs: DataFrame, packages: DataFrame | None = None) -> DataFrame:
    """The change log: one row per dependency name that differs from the previous set.

    `package` comes from `pairs` when it carries one, else from `packages`.
    """
    prev = F.coalesce(F.col("prev_deps"), F.expr(_EMPTY_MAP))
    diff = F.map_zip_with(prev, F.col("deps"),
                          lambda k, p, c: F.struct(p.alias("old"), c.alias("new")))
    named = "package" in pairs.columns
    # A time bucket carried by the pairs travels with each event.
    extra = ["_spread"] if "_spread" in pairs.columns else []
    rows = (pairs.select("repo_id", "seq", "time", "commit", "source",
                         *(["package"] if named else []), *extra,
                         F.explode(diff).alias("dependency", "_d"))
            .filter(~F.col("_d.old").eqNullSafe(F.col("_d.new"))))
    event = (F.when(F.col("_d.old").isNull(), "new")
             .when(F.col("_d.new").isNull(), "removed")
             .otherwise("updated"))
    version = F.coalesce(F.col("_d.new"), F.col("_d.old"))
    rows = rows.select("repo_id", "seq", "time", "commit", "source", "dependency",
                       *(["package"] if named else []), *extra,
                       version.alias("version"), event.alias("event"))
    if not named:
        rows = rows.join(packages.select("repo_id", "package"), "repo_id")
    return rows.select(*EVENT_COLUMNS, *extra)


def initial_dependencies(events: DataFrame) -> DataFrame:
    return events.filter(F.col("seq") == 1)


def added_dependencies(events: DataFrame) -> DataFrame:
    return events.filter((F.col("seq") > 1) & (F.col("event") == "new"))


def removed_dependencies(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event") == "removed")


def updated_dependencies(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event") == "updated")


def package_renames(numbered: DataFrame) -> DataFrame:
    """Repositories whose valid snapshots carry more than one distinct name."""
    firsts = numbered.groupBy("repo_id", "name").agg(
        F.min("seq").alias("_first_seq"), F.min_by("time", "seq").alias("_first_time"))
    per_repo = firsts.groupBy("repo_id").agg(
        F.array_sort(F.collect_list(F.struct("_first_seq", "name", "_first_time"))).alias("_n"))
    return (per_repo.filter(F.size("_n") > 1)
            .select("repo_id",
                    F.col("_n")[0]["name"].alias("canonical"),
                    F.transform("_n", lambda x: x["name"]).alias("names"),
                    F.size("_n").alias("n_names"),
                    F.col("_n")[1]["_first_time"].cast("bigint").alias("renamed_at")))


def as_coded_events(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Change log and packages the way the original job pairs snapshots.

    Takes `decode_snapshots` output. Every snapshot whose path parses is
    numbered, whatever its status; a pair yields events only when both
    snapshots are ok, and the first snapshot only when it is ok, so changes
    across an invalid or deleted snapshot are lost. The package is the name of
    the earliest ok snapshot. Returns (events, packages) with the columns of
    `dependency_events` and `canonical_packages`.
    """
    spread = ["_spread"] if "_spread" in decoded.columns else []
    parsed = decoded.filter(F.col("repo_id").isNotNull()).select(
        "path", "repo_id", "time_ms", "time", "commit", "source", "name", *spread,
        (F.col("status") == "ok").alias("ok"),
        effective_dependencies(F.col("dependencies"), F.col("dev_dependencies")).alias("deps"))
    order = ["time_ms", "commit", "path"]
    if spread:
        numbered = number_in_buckets(parsed, ["repo_id"], "_spread", order).drop("_spread")
    else:
        numbered = number_within(parsed, ["repo_id"], order)
    prev = numbered.select("repo_id", (F.col("seq") + 1).alias("seq"),
                           F.col("ok").alias("prev_ok"), F.col("deps").alias("prev_deps"))
    pairs = (numbered.join(prev, ["repo_id", "seq"], "left")
             .filter(F.col("ok") & ((F.col("seq") == 1) | F.coalesce("prev_ok", F.lit(False)))))
    packages = (numbered.filter("ok").groupBy("repo_id")
                .agg(F.min(F.struct("seq", "name", "source", "time_ms", "commit")).alias("_f"))
                .select("repo_id", F.col("_f.name").alias("package"), F.col("_f.source").alias("source"),
                        F.col("_f.time_ms").alias("time_ms"), F.col("_f.commit").alias("commit")))
    return dependency_events(pairs, packages), packages
