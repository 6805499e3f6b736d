"""Corrections of published usage counts after more snapshot files have landed."""

from __future__ import annotations

from pyspark.sql import functions as F

from deptrail.functions.names import name_key
from deptrail.operators import graph, usage
from deptrail.plans.history import DecodedHistory, ManifestHistory
from deptrail.sources import tables


def usage_revisions(spark, root, published_at: str = "2017-01-01 00:00:00", start_date: str = "2016-12-31",
                    days_back: int = 365):
    """Published daily counts that files landed since have made wrong, next to the right ones.

    The published series saw only files landed before `published_at`. What it
    held is worked out again just for repositories that got a valid file since
    and the packages they belong to, now or then; all others count alike in
    both series. Files are decoded once for both.
    """
    now = ManifestHistory.from_root(spark, root)
    start, end = usage.day_range(start_date, days_back)
    early = (now.raw.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
             .filter(F.col("landed_at") < F.lit(published_at).cast("timestamp_ntz")).select("path"))
    late = now.decoded.filter("status = 'ok'").join(early, "path", "left_anti")
    touched = late.select("repo_id").distinct().checkpoint(eager=True)
    then = DecodedHistory(now.decoded.join(touched, "repo_id", "left_semi").join(early, "path", "left_semi"))

    owners = now.packages.join(touched, "repo_id", "left_semi").select("package")
    sources = (owners.unionByName(then.packages.select("package")).select(name_key("package").alias("src"))
               .distinct().checkpoint(eager=True))
    unchanged = (now.intervals.join(touched, "repo_id", "left_anti")
                 .join(sources, name_key("package") == F.col("src"), "left_semi"))
    spans = ["package", "dependency", "valid_from", "valid_to"]
    withdrawn = graph.stitch_edges(then.intervals.select(spans).unionByName(unchanged.select(spans)))
    withdrawn = withdrawn.join(sources, "src", "left_semi")
    edges = now.edges.checkpoint(eager=True)
    counts = usage.revised_counts(edges, edges.join(sources, "src", "left_semi"), withdrawn, start, end)

    former = then.vertices.select("key", F.col("name").alias("former"))
    names = (now.vertices.join(former, "key", "full")
             .select("key", F.coalesce("name", "former").alias("package_id")))
    return counts.join(names, "key").select("package_id", "usage_date", "published_count", "current_count", "change")
