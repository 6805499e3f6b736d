"""Jobs of the collection side: commit listings, crawl plans, metadata refresh, landing."""

from __future__ import annotations

from pyspark.sql import functions as F

from deptrail.operators import crawl
from deptrail.plans.history import ManifestHistory
from deptrail.sources import tables
from deptrail.streaming.landing import append_new_snapshots, read_landed


def scan_commits(spark, root):
    """One row per listed repository commit with its committer time in epoch ms."""
    return crawl.scan_commits(tables.commit_listings(spark, root))


def scan_repositories(spark, root):
    """Stored repository metadata with repo_id from the path and its ETag."""
    return crawl.scan_repositories(tables.repositories(spark, root))


def crawl_plan(spark, root):
    """Listed commits of requested repositories that still lack a landed snapshot."""
    landed = crawl.landed_keys(tables.manifest_files(spark, root).select("path"))
    return crawl.crawl_plan(tables.crawl_requests(spark, root),
                            crawl.scan_commits(tables.commit_listings(spark, root)), landed)


def commit_snapshot_coverage(spark, root):
    """Listed versus landed and valid commits per repository."""
    statuses = ManifestHistory.from_root(spark, root).statuses
    return crawl.commit_snapshot_coverage(
        crawl.scan_commits(tables.commit_listings(spark, root)), statuses)


def refresh_repositories(spark, root, output_dir: str | None = None):
    """Stored metadata upserted with the latest fetch round; optionally written as a new table."""
    out = crawl.refresh_repositories(tables.repositories(spark, root),
                                     tables.repository_fetches(spark, root))
    if output_dir:
        out.write.mode("overwrite").parquet(output_dir)
    return out


def land_snapshots(spark, root, target_dir: str | None = None):
    """The compacted snapshot table: each repository commit once.

    With `target_dir`, only keys not stored there yet are appended, so reruns
    and restarts store nothing twice.
    """
    raw = tables.manifest_files(spark, root)
    if target_dir is None:
        return crawl.land_snapshots(raw)
    append_new_snapshots(raw, target_dir)
    return read_landed(spark, target_dir)


def landing_bad_paths(spark, root):
    """Landed rows skipped because their path does not parse, with their count per path."""
    return (crawl.bad_path_rows(tables.manifest_files(spark, root))
            .groupBy("path").agg(F.count(F.lit(1)).alias("rows")))


# DuckDB SQL stating the same results over the landed tables.

SCAN_REPOSITORIES_SQL = """
SELECT split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS repo_id, id, full_name,
       owner.login AS owner_login, fork, language, created_at, pushed_at, stargazers_count,
       forks_count, open_issues_count, meta.etag AS etag, meta.status AS status
FROM repositories
"""

LAND_SNAPSHOTS_SQL = r"""
WITH p AS (
  SELECT path, body, landed_at,
         regexp_extract(path, '^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$', 1) AS owner,
         regexp_extract(path, '^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$', 2) AS repo,
         TRY_CAST(regexp_extract(path, '^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$', 3)
                  AS BIGINT) AS time_ms,
         regexp_extract(path, '^([^/]+)/([^/]+)/package_([0-9]+)_([^/_.]+)\.json$', 4) AS commit
  FROM manifest_files
  WHERE regexp_matches(path, '^[^/]+/[^/]+/package_[0-9]+_[^/_.]+\.json$')),
ranked AS (
  SELECT owner || '/' || repo AS repo_id, commit, time_ms, path, body, landed_at,
         row_number() OVER (PARTITION BY owner || '/' || repo, commit
                            ORDER BY landed_at, path, body) AS rn
  FROM p WHERE time_ms IS NOT NULL)
SELECT repo_id, commit, time_ms, path, body, landed_at FROM ranked WHERE rn = 1
"""
