"""Reports on how libraries relate: what rests on them, what replaces them, what goes with them, and who uses them."""

from __future__ import annotations

from pyspark.sql import functions as F

from deptrail.functions.times import midnight_seconds
from deptrail.operators import audience, companions, graph, usage
from deptrail.plans.history import PROBE_INSTANT, ManifestHistory
from deptrail.sources import tables


def _latest_sets(history: ManifestHistory):
    """Each repository's package name with what its latest valid snapshot declares (deps)."""
    return history.latest.join(history.packages.select("repo_id", "package"), "repo_id").select("repo_id", "package", "deps")


def library_importance(spark, root, t: int = PROBE_INSTANT):
    """How much of the dependency graph at instant t rests on each library, directly or through others."""
    history = ManifestHistory.from_root(spark, root)
    vertices = history.vertices.checkpoint(eager=True)
    scores = graph.importance(vertices, graph.edge_pairs(graph.edges_as_of(history.edges, t)))
    return scores.join(vertices, "key").select(F.col("name").alias("package_id"), "dependents", "score")


def library_replacements(spark, root):
    """What packages take up in the commit in which they drop a library."""
    history = ManifestHistory.from_root(spark, root)
    names = history.vertices
    found = companions.replacements(history.pairs)
    return (found.join(names.select(F.col("key").alias("dropped"), F.col("name").alias("dropped_name")), "dropped")
            .join(names.select(F.col("key").alias("taken_up"), F.col("name").alias("taken_up_name")), "taken_up")
            .select(F.col("dropped_name").alias("dropped"), F.col("taken_up_name").alias("taken_up"), "packages",
                    "dropped_by", (F.col("packages") / F.col("dropped_by")).alias("share")))


def related_libraries(spark, root):
    """Pairs of libraries used together now, and how closely they go together."""
    history = ManifestHistory.from_root(spark, root)
    latest = _latest_sets(history)
    one, two = (history.vertices.select(F.col("key").alias(side), F.col("name").alias(f"name_{side}")) for side in "ab")
    found = companions.together(latest).join(one, "a").join(two, "b")
    ordered = F.col("name_a") < F.col("name_b")
    first, second = (F.struct(F.col(f"name_{side}").alias("name"), F.col(f"packages_{side}").alias("packages")) for side in "ab")
    found = found.withColumns({"one": F.when(ordered, first).otherwise(second), "two": F.when(ordered, second).otherwise(first)})
    return found.select(F.col("one.name").alias("library_a"), F.col("two.name").alias("library_b"), "together",
                        F.col("one.packages").alias("packages_a"), F.col("two.packages").alias("packages_b"), "similarity")


def recommended_libraries(spark, root, most: int = 10):
    """For every repository, the libraries not in use yet that go best with those it uses."""
    history = ManifestHistory.from_root(spark, root)
    latest = _latest_sets(history).checkpoint(eager=True)
    found = companions.recommended(latest, companions.together(latest), history.vertices, most)
    return found.select("repo_id", "rank", F.col("name").alias("package_id"), "score")


def library_communities(spark, root):
    """Families of libraries that are used together, each under the name of its most used one."""
    history = ManifestHistory.from_root(spark, root)
    names = history.vertices.checkpoint(eager=True)
    found = companions.communities(companions.together(_latest_sets(history)))
    return (found.join(names, "key").join(names.select(F.col("key").alias("core"), F.col("name").alias("community")), "core")
            .select("community", F.col("name").alias("package_id"), "members", "packages"))


def library_retention(spark, root, end: str = "2017-01-01", days: int = 30):
    """How many of a library's users are still there so long after taking it up, seen until `end`."""
    history = ManifestHistory.from_root(spark, root)
    found = audience.retention(history.edges, midnight_seconds(end), days)
    return found.join(history.vertices, "key").select(F.col("name").alias("package_id"), "age_days", "at_risk", "retained")


def active_usage_monthly(spark, root, first: str = "2015-01-01", last: str = "2016-12-01"):
    """Packages using each library at the end of each month, and how many of them were pushed to in it."""
    history = ManifestHistory.from_root(spark, root)
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    found = audience.active_users(history.intervals, audience.pushed_months(tables.activity_lines(spark, root)), months)
    return found.join(history.vertices, "key").select(F.col("name").alias("package_id"), "month", "dependents", "active_dependents")


def usage_through_renames(spark, root, start_date: str = "2016-12-31", days_back: int = 365):
    """Daily usage with one series for a library under all names that its package has had."""
    history = ManifestHistory.from_root(spark, root)
    renamed = audience.renamed_keys(history.pairs, tables.repositories(spark, root))
    vertices, edges = audience.under_one_name(history.vertices, history.edges, renamed)
    return usage.daily_usage(vertices, edges, start_date, days_back)
