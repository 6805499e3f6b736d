"""Table logic of the crawler: what to fetch next and how stored metadata is refreshed.

The crawler itself (HTTP, tokens, rate limits) is not part of this library;
what it decides is expressed here as joins over the tables it lands: crawl
requests, saved commit listings, landed snapshot files and repository metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deptrail.functions.paths import first_two_segments, snapshot_key
from deptrail.functions.times import epoch_millis

_WHITE = " \t\n\r"


def requested_repositories(requests: DataFrame) -> DataFrame:
    """Distinct requested repositories as (repo_key): trimmed, one slash, lower-cased."""
    repo = F.btrim("repo", F.lit(_WHITE))
    return (requests.select(repo.alias("_r"))
            .filter(F.size(F.split("_r", "/")) == 2)
            .select(F.lower("_r").alias("repo_key")).distinct())


def scan_commits(listings: DataFrame) -> DataFrame:
    """One row per (repo_id, commit) of saved commit-list pages.

    time_ms is the smallest parseable committer date (ISO-8601, offset
    honoured) as epoch milliseconds; listings counts the rows of the commit.
    """
    rows = listings.select(first_two_segments(F.col("path")).alias("repo_id"),
                           F.col("sha").alias("commit"),
                           epoch_millis(F.col("commit.committer.date")).alias("time_ms"))
    return rows.groupBy("repo_id", "commit").agg(
        F.min("time_ms").alias("time_ms"), F.count(F.lit(1)).alias("listings"))


def landed_keys(manifest_paths: DataFrame) -> DataFrame:
    """Distinct (repo_id, commit) parsed from landed snapshot paths."""
    key = snapshot_key(F.col("path"))
    return (manifest_paths.select(key["repo_id"].alias("repo_id"), key["commit"].alias("commit"))
            .filter(F.col("repo_id").isNotNull()).distinct())


def crawl_plan(requests: DataFrame, commits: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed commits of requested repositories without a landed snapshot, with target paths."""
    wanted = requested_repositories(requests)
    listed = commits.join(wanted, F.lower(F.col("repo_id")) == F.col("repo_key"), "left_semi")
    missing = listed.join(landed, ["repo_id", "commit"], "left_anti")
    target = F.when(F.col("time_ms").isNotNull(),
                    F.format_string("%s/package_%d_%s.json", F.col("repo_id"), F.col("time_ms"),
                                    F.col("commit")))
    return missing.select("repo_id", "commit", "time_ms", target.alias("target_path"))


def commit_snapshot_coverage(commits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per listed repository: listed, landed, valid, missing and unlisted commits."""
    landed = (statuses.filter(F.col("repo_id").isNotNull())
              .groupBy("repo_id", "commit")
              .agg(F.max((F.col("status") == "ok").cast("int")).alias("_ok")))
    listed = commits.select("repo_id", "commit").distinct()
    both = listed.withColumn("_listed", F.lit(True)).join(landed, ["repo_id", "commit"], "full_outer")
    per = both.groupBy("repo_id").agg(
        F.count_if(F.col("_listed").isNotNull()).alias("listed"),
        F.count_if(F.col("_listed").isNotNull() & F.col("_ok").isNotNull()).alias("landed"),
        F.count_if(F.col("_listed").isNotNull() & (F.col("_ok") == 1)).alias("valid"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted"))
    return (per.filter(F.col("listed") > 0)
            .select("repo_id", "listed", "landed", "valid",
                    (F.col("listed") - F.col("landed")).alias("missing"), "unlisted"))


def scan_repositories(stored: DataFrame) -> DataFrame:
    """Stored metadata keyed by the repository of its path, with its ETag."""
    return stored.select(
        first_two_segments(F.col("path")).alias("repo_id"), "id", "full_name",
        F.col("owner.login").alias("owner_login"), "fork", "language", "created_at", "pushed_at",
        "stargazers_count", "forks_count", "open_issues_count",
        F.col("meta.etag").alias("etag"), F.col("meta.status").alias("status"))


def refresh_repositories(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Conditional upsert of stored metadata with the latest fetch per path.

    kept: no fetch, a 304, or an equal ETag (NULL equals NULL), returning the
    stored row; replaced: a 200 with another ETag; inserted: a 200 for a path
    not stored. A 304 for a path not stored gives no row.
    """
    columns = [c for c in stored.columns]
    rank = F.struct(F.col("fetched_at"), F.col("meta.status").startswith("200").alias("_ok"),
                    F.col("meta.etag").alias("_etag"))
    latest = (fetches.groupBy("path")
              .agg(F.max_by(F.struct(*[F.col(c) for c in columns if c != "path"]), rank).alias("_f")))
    joined = stored.select(*columns, F.lit(True).alias("_stored")).alias("s").join(
        latest.alias("f"), "path", "full_outer")
    status = F.col("_f.meta.status")
    is_200 = F.coalesce(status.startswith("200"), F.lit(False))
    is_304 = F.coalesce(status.startswith("304"), F.lit(False))
    has_stored = F.col("_stored").isNotNull()
    same_etag = F.col("s.meta.etag").eqNullSafe(F.col("_f.meta.etag"))
    action = (F.when(has_stored & (F.col("_f").isNull() | is_304 | same_etag | ~is_200), "kept")
              .when(has_stored & is_200, "replaced")
              .when(~has_stored & is_200, "inserted"))
    chosen = joined.select("*", action.alias("action")).filter(F.col("action").isNotNull())
    take_fetch = F.col("action") != "kept"
    return chosen.select(
        "path",
        *[F.when(take_fetch, F.col(f"_f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
          for c in columns if c != "path"],
        "action")


def land_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (repo_id, commit) parsed from the path; bad paths are not landed.

    The kept row has the earliest landed_at, then the smallest path, then the
    smallest body.
    """
    key = snapshot_key(F.col("path"))
    rows = (raw.select(key["repo_id"].alias("repo_id"), key["commit"].alias("commit"),
                       key["time_ms"].alias("time_ms"), "path", "body", "landed_at")
            .filter(F.col("repo_id").isNotNull()))
    first = F.min(F.struct("landed_at", "path", "body", "time_ms"))
    return (rows.groupBy("repo_id", "commit").agg(first.alias("_r"))
            .select("repo_id", "commit", F.col("_r.time_ms").alias("time_ms"),
                    F.col("_r.path").alias("path"), F.col("_r.body").alias("body"),
                    F.col("_r.landed_at").alias("landed_at")))


def bad_path_rows(raw: DataFrame) -> DataFrame:
    """Landed rows whose path does not parse; reported, never landed."""
    return raw.filter(~snapshot_key(F.col("path"))["ok"])
