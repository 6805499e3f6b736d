"""The snapshot history of all repositories, assembled once per job.

`ManifestHistory` derives, lazily and in order, every table the snapshot jobs
share: indexed files, decoded manifests, numbered valid snapshots, pairs,
canonical packages, the change log, spans, merged edges and vertices. Raw
files are shuffled once, by (repository, commit-time bucket), so a repository
with a huge history is split over many tasks; decoding happens right after
that shuffle and its narrow result is checkpointed, because every later table
reads it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deptrail.functions.buckets import bucket_of, time_splits
from deptrail.functions.names import NULL_KEY, name_key
from deptrail.functions.paths import snapshot_key
from deptrail.functions.times import day_of_seconds, midnight_seconds
from deptrail.operators import changes, graph, snapshots, usage
from deptrail.operators.sequence import number_and_pair
from deptrail.session import checkpoint_dir, shuffle_partitions, work_dir
from deptrail.sources import sinks, tables

#: Snapshot files that one task takes at a time; their texts are held in its memory.
PART_FILES = 10_000

#: Time buckets that the largest tables need; each lengthens the expression that finds a row's bucket.
MOST_BUCKETS = 50

# Probe instant of the graph reports: 2016-01-01 00:00:00 UTC.
PROBE_INSTANT = 1451606400


class ManifestHistory:
    """All derived tables of one set of landed snapshot files (path, body[, landed_at])."""

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "ManifestHistory":
        return cls(tables.manifest_files(spark, root))

    @cached_property
    def parts(self) -> int | None:
        """Tasks that share the snapshots, if they are too many for the session's shuffle partitions."""
        parts = -(-self.raw.count() // PART_FILES)
        return parts if parts > shuffle_partitions(self.raw.sparkSession) else None

    @property
    def buckets(self) -> int:
        """Time buckets, of which one repository can fill as many tasks."""
        return max(shuffle_partitions(self.raw.sparkSession), min(self.parts or 0, MOST_BUCKETS))

    @cached_property
    def splits(self) -> list[int]:
        """Commit times (epoch ms) cutting the snapshots into equal-count buckets."""
        times = self.raw.select(snapshot_key(F.col("path"))["time_ms"].alias("t"))
        return time_splits(times, "t", self.buckets)

    @cached_property
    def spread(self) -> Column:
        """Time bucket of a snapshot."""
        return bucket_of(F.col("time_ms"), self.splits)

    @cached_property
    def index(self) -> DataFrame:
        """Indexed files, shuffled once by (repository, time bucket)."""
        return snapshots.index_snapshots(self.raw, spread=self.spread, partitions=self.parts)

    @cached_property
    def decoded(self) -> DataFrame:
        """Every file decoded and classified, without the raw text.

        Checkpointed: it is the one expensive step and every later table reads
        it. The checkpoint keeps the (repository, time bucket) partitioning.
        """
        checkpoint_dir(self.raw.sparkSession)
        return snapshots.decode_snapshots(self.index).checkpoint(eager=True)

    @cached_property
    def manifests(self) -> DataFrame:
        return (self.decoded.filter(F.col("envelope_status") == "ok")
                .drop("envelope_status", "_spread"))

    @cached_property
    def statuses(self) -> DataFrame:
        return snapshots.validate_snapshots(self.decoded)

    @cached_property
    def pairs(self) -> DataFrame:
        """Valid snapshots numbered per repository, each with the valid one before it.

        Adds seq, prev_commit, prev_deps and package (the name of the
        repository's first valid snapshot), without shuffling decoded rows.
        """
        ok = self.decoded.filter(F.col("status") == "ok").select(
            "repo_id", "_spread", "time_ms", "time", "commit", "path", "source", "name",
            snapshots.effective_dependencies(F.col("dependencies"), F.col("dev_dependencies"))
            .alias("deps"))
        paired = number_and_pair(ok, ["repo_id"], "_spread", ["time_ms", "commit", "path"],
                                 carry=["commit", "deps"], first=["name"], parts=self.parts)
        return paired.withColumnRenamed("first_name", "package")

    @cached_property
    def numbered(self) -> DataFrame:
        return self.pairs.drop("prev_commit", "prev_deps", "package", "_spread")

    @cached_property
    def packages(self) -> DataFrame:
        return changes.canonical_packages(self.numbered)

    @cached_property
    def _events(self) -> DataFrame:
        """The change log with each event's snapshot time bucket (`_spread`).

        Checkpointed: spans, edges, vertices and the reports all read it, and
        each of their branches would otherwise redo the pairing window and the
        dependency-map diff. It holds only changes, so it is far smaller than
        the paired snapshots it comes from.
        """
        checkpoint_dir(self.raw.sparkSession)
        return changes.dependency_events(self.pairs, self.packages).checkpoint(eager=True)

    @cached_property
    def events(self) -> DataFrame:
        return self._events.drop("_spread")

    @cached_property
    def _intervals(self) -> DataFrame:
        """Spans per (repository, dependency), in the snapshots' time buckets.

        A span keeps the bucket of the snapshot that opened it; that bucket
        never decreases along a group's order, which is all the pieces need.
        Checkpointed because merging spans reads them in four branches.
        """
        checkpoint_dir(self.raw.sparkSession)
        return graph.usage_intervals(self._events, bucket="_spread", parts=self.parts).checkpoint(eager=True)

    @cached_property
    def intervals(self) -> DataFrame:
        return self._intervals.drop("_spread")

    @cached_property
    def edges(self) -> DataFrame:
        return graph.stitch_edges(self._intervals, bucket="_spread", parts=self.parts)

    @cached_property
    def vertices(self) -> DataFrame:
        return graph.package_vertices(self.packages, self.events)

    @cached_property
    def latest(self) -> DataFrame:
        """Each repository's latest valid snapshot (highest seq)."""
        last = self.numbered.groupBy("repo_id").agg(F.max("seq").alias("seq"))
        return self.numbered.join(last, ["repo_id", "seq"])

    def latest_declared(self) -> DataFrame:
        """Effective dependency rows (with scope) of each repository's latest valid snapshot."""
        latest = self.manifests.join(self.latest.select("path"), "path", "left_semi")
        return snapshots.declared_dependencies(latest)

    def daily(self, start_date, days_back: int) -> DataFrame:
        return usage.daily_usage(self.vertices, self.edges, start_date, days_back)


class DecodedHistory(ManifestHistory):
    """The same derived tables over files decoded earlier, so no body is decoded again.

    `decoded` holds rows of `snapshots.decode_snapshots` without the time
    bucket, for example stored batch by batch as files land. Buckets are cut
    afresh from these rows' commit times, which keeps them non-decreasing
    within each repository however the rows were gathered, and the rows are
    shuffled once by (repository, bucket) and checkpointed.
    """

    def __init__(self, decoded: DataFrame):
        super().__init__(decoded.drop("_spread"))

    @cached_property
    def splits(self) -> list[int]:
        return time_splits(self.raw, "time_ms", self.buckets)

    @cached_property
    def index(self) -> DataFrame:
        raise AttributeError("a decoded history has no raw files to index")

    @cached_property
    def decoded(self) -> DataFrame:
        # Bad paths have no repository; spread them by path hash, as indexing does.
        spread = F.when(F.col("repo_id").isNotNull(), self.spread).otherwise(
            F.pmod(F.hash("path"), F.lit(1024)))
        checkpoint_dir(self.raw.sparkSession)
        return (self.raw.withColumn("_spread", spread)
                .repartition("repo_id", "_spread").checkpoint(eager=True))


def _history(spark, root) -> ManifestHistory:
    return ManifestHistory.from_root(spark, root)


# Snapshot files and manifests ---------------------------------------------

def index_snapshots(spark, root):
    """Key every landed snapshot file by repository, time and commit; lift its envelope."""
    return snapshots.index_snapshots(tables.manifest_files(spark, root))


def decode_manifests(spark, root):
    """Decode and parse every envelope-ok snapshot into a name and two dependency maps."""
    return _history(spark, root).manifests


def validate_snapshots(spark, root):
    """Classify every landed snapshot file by the first problem it has."""
    return _history(spark, root).statuses


def snapshot_quarantine(spark, root):
    """The non-ok files with their status, kept aside for inspection."""
    return _history(spark, root).statuses.filter(F.col("status") != "ok")


def snapshot_quality_report(spark, root):
    """Files per repository and status (bad paths form one NULL-repository group)."""
    return (_history(spark, root).statuses.groupBy("repo_id", "status")
            .agg(F.count_distinct("path").alias("files")))


def declared_dependencies(spark, root):
    """Each valid snapshot's effective dependency set with version and scope."""
    return snapshots.declared_dependencies(_history(spark, root).manifests)


def encode_snapshots(spark, root):
    """Ok manifests turned back into crawler-format paths and envelopes."""
    return snapshots.encode_snapshots(_history(spark, root).manifests)


# Change log ----------------------------------------------------------------

def pair_snapshots(spark, root):
    """Valid snapshots numbered in commit order, each with the previous valid commit."""
    return _history(spark, root).pairs.select("repo_id", "commit", "time_ms", "seq", "prev_commit")


def canonical_packages(spark, root):
    """Each repository's package name and source from its first valid snapshot."""
    return _history(spark, root).packages.select("repo_id", "package", "source")


def dependency_events(spark, root):
    """The full change log: additions, version changes and removals."""
    return _history(spark, root).events


def initial_dependencies(spark, root):
    return changes.initial_dependencies(_history(spark, root).events)


def added_dependencies(spark, root):
    return changes.added_dependencies(_history(spark, root).events)


def removed_dependencies(spark, root):
    return changes.removed_dependencies(_history(spark, root).events)


def updated_dependencies(spark, root):
    return changes.updated_dependencies(_history(spark, root).events)


def package_renames(spark, root):
    """Repositories whose manifest name changed; they keep their first name."""
    return changes.package_renames(_history(spark, root).numbered)


def fork_groups(spark, root):
    """Package names held by several repositories, with the commits they share."""
    h = _history(spark, root)
    pk = h.packages.select("repo_id", "package")
    groups = pk.groupBy("package").agg(F.array_sort(F.collect_list("repo_id")).alias("repos"))
    groups = groups.filter(F.size("repos") >= 2)
    members = pk.join(groups.select("package"), "package")
    commits = (h.numbered.select("repo_id", "commit").distinct().join(members, "repo_id")
               .groupBy("package", "commit").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") >= 2)
               .groupBy("package").agg(F.count(F.lit(1)).alias("shared_commits")))
    return (groups.join(commits, "package", "left")
            .select("package", "repos", F.size("repos").alias("n_repos"),
                    F.coalesce("shared_commits", F.lit(0)).alias("shared_commits")))


# Graph ---------------------------------------------------------------------

def usage_intervals(spark, root):
    """Half-open spans during which a repository declared a dependency."""
    return _history(spark, root).intervals.select(
        "repo_id", "package", "dependency", "version", "valid_from", "valid_to")


def stitch_edges(spark, root):
    """Maximal unbroken spans of use per (dependent key, library key)."""
    return _history(spark, root).edges


def package_vertices(spark, root):
    """Every package and dependency name, one per normalised key."""
    return _history(spark, root).vertices


def name_collisions(spark, root):
    """Vertex keys reached by several spellings."""
    h = _history(spark, root)
    return graph.name_collisions(h.packages, h.events)


def edges_as_of(spark, root, t: int = PROBE_INSTANT):
    return graph.edges_as_of(_history(spark, root).edges, t)


def in_degrees(spark, root, t: int = PROBE_INSTANT):
    return graph.in_degrees(graph.edges_as_of(_history(spark, root).edges, t))


def edge_triplets(spark, root):
    h = _history(spark, root)
    return graph.edge_triplets(h.vertices, h.edges)


def graph_stats(spark, root, t: int = PROBE_INSTANT):
    h = _history(spark, root)
    return graph.graph_stats(h.packages, h.vertices, h.edges, h.events, t)


def usage_as_of(spark, root, t: int = PROBE_INSTANT):
    """Direct dependents of every vertex at instant t, zero when unused."""
    h = _history(spark, root)
    return usage.usage_as_of(h.vertices, h.edges, t)


def daily_usage(spark, root, start_date: str = "2016-12-31", days_back: int = 365):
    """Daily direct-dependent counts of every vertex over days_back days ending start_date."""
    return _history(spark, root).daily(start_date, days_back)


def snapshot_usage_daily(spark, root, start_date: str = "2016-12-31", days_back: int = 30,
                         output_dir: str | None = None):
    """Daily counts for the 30 days ending start_date, straight from snapshot files.

    With `output_dir`, the counts are also written there partitioned by
    usage_date; a rerun replaces exactly the days it computes.
    """
    out = _history(spark, root).daily(start_date, days_back)
    if output_dir:
        sinks.write_usage_files(out, output_dir)
    return out


# Reports over the latest snapshots and the change log ----------------------

def latest_snapshot_usage(spark, root):
    """Packages whose repository's latest valid snapshot declares each library."""
    h = _history(spark, root)
    declared = h.latest_declared().join(h.packages.select("repo_id", "package"), "repo_id")
    counts = (declared.select(name_key("dependency").alias("key"), name_key("package").alias("_p"))
              .filter(F.col("key") != "null")
              .groupBy("key").agg(F.count_distinct("_p").alias("packages")))
    return counts.join(h.vertices, "key").select(F.col("name").alias("package_id"), "packages")


def runtime_dev_split(spark, root):
    """Per library: repositories using it at runtime versus only for development."""
    d = _history(spark, root).latest_declared()
    return d.groupBy("dependency").agg(
        F.count_distinct(F.when(F.col("scope") == "runtime", F.col("repo_id"))).alias("runtime"),
        F.count_distinct(F.when(F.col("scope") == "dev", F.col("repo_id"))).alias("dev"))


def version_spread(spark, root):
    """Per library: distinct versions declared now, repositories, most common version."""
    d = _history(spark, root).latest_declared()
    per_version = d.groupBy("dependency", "version").agg(F.count_distinct("repo_id").alias("_r"))
    top = F.min_by("version", F.struct((-F.col("_r")).alias("r"), F.col("version").alias("v")))
    tops = per_version.groupBy("dependency").agg(
        F.count(F.lit(1)).alias("versions"), top.alias("top_version"))
    repos = d.groupBy("dependency").agg(F.count_distinct("repo_id").alias("repos"))
    return tops.join(repos, "dependency").select("dependency", "versions", "repos", "top_version")


def dependency_churn_monthly(spark, root):
    """Monthly additions, updates and removals across all repositories."""
    ev = _history(spark, root).events
    month = F.trunc(day_of_seconds(F.col("time")), "month")
    return ev.groupBy(month.alias("month"), "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("dependency").alias("libraries"))


def dependency_lifetimes(spark, root):
    """Per library: merged spans in repositories, open ones, mean closed lifetime in days."""
    h = _history(spark, root)
    spans = graph.merge_spans(h._intervals, ["repo_id", "dependency"], "_spread", h.parts)
    return spans.groupBy("dependency").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_if(F.col("valid_to").isNull()).alias("open_spans"),
        F.avg((F.col("valid_to") - F.col("valid_from")) / 86400.0).alias("mean_days"))


def library_first_adoption(spark, root):
    """Per library key: first declaration time, by which repository, and adopters."""
    ev = _history(spark, root).events.filter(F.col("event") == "new")
    return ev.groupBy(name_key("dependency").alias("key")).agg(
        F.min("time").alias("first_time"),
        F.min_by("repo_id", F.struct("time", "repo_id")).alias("first_repo"),
        F.count_distinct("repo_id").alias("adopters"))


def approx_library_reach(spark, root, rsd: float = 0.01):
    """Approximate distinct repositories that ever declared each library (HyperLogLog++)."""
    h = _history(spark, root)
    reach = h.events.groupBy(name_key("dependency").alias("key")).agg(
        F.approx_count_distinct("repo_id", rsd).cast("double").alias("reach"))
    return reach.join(h.vertices, "key").select(F.col("name").alias("package_id"), "reach")


def top_libraries(spark, root, day: str = "2016-12-31", k: int = 20):
    """Libraries ranked by direct dependents on `day`; ties at the boundary all kept."""
    counts = _history(spark, root).daily(day, 1).filter(F.col("usage_count") > 0)
    # rank = 1 + number of vertices with a strictly larger count. Only the k
    # largest distinct counts can rank within k, and every count above one of
    # them is among them, so their histogram (a distributed top-k, at most k
    # rows) gives exact ranks; that bounded table is what gets broadcast.
    hist = (counts.groupBy("usage_count").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("usage_count").desc()).limit(k))
    above = Window.orderBy(F.col("usage_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select("usage_count",
                        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return (counts.join(F.broadcast(ranks.filter(F.col("rank") <= k)), "usage_count")
            .select("rank", "package_id", "usage_count"))


def version_adoption_daily(spark, root, start_date: str = "2016-12-31", days_back: int = 30):
    """Per library, version string and day: packages declaring that version at 00:00 UTC.

    Follows how the dependents of a library move between releases. Spans keep
    the version that opened them and are merged per (dependent key, library
    key, version), in the same time buckets as the edges.
    """
    h = _history(spark, root)
    edges = graph.stitch_edges(h._intervals, bucket="_spread", by=("version",), parts=h.parts)
    return usage.daily_version_usage(h.vertices, edges, start_date, days_back)


def usage_growth(spark, root, start_date: str = "2016-12-31", days_back: int = 30):
    """Change in dependents over the window: first and last day, change and peak."""
    days = usage.day_range(start_date, days_back)
    first_d = F.date_from_unix_date(F.lit(days[0]))
    last_d = F.date_from_unix_date(F.lit(days[1]))
    d = _history(spark, root).daily(start_date, days_back)
    g = d.groupBy("package_id").agg(
        F.max(F.when(F.col("usage_date") == first_d, F.col("usage_count"))).alias("first_count"),
        F.max(F.when(F.col("usage_date") == last_d, F.col("usage_count"))).alias("last_count"),
        F.max("usage_count").alias("peak"))
    return (g.filter((F.col("first_count") != 0) | (F.col("last_count") != 0))
            .select("package_id", "first_count", "last_count",
                    (F.col("last_count") - F.col("first_count")).alias("change"), "peak"))


def popular_repositories_usage(spark, root, day: str = "2016-12-31"):
    """Stars of each stored repository next to its package's dependents on `day`."""
    h = _history(spark, root)
    repos = tables.repositories(spark, root).select(
        F.concat_ws("/", F.split_part("path", F.lit("/"), F.lit(1)),
                    F.split_part("path", F.lit("/"), F.lit(2))).alias("repo_id"),
        F.col("stargazers_count").alias("stars"))
    degrees = graph.in_degrees(graph.edges_as_of(h.edges, midnight_seconds(day)))
    degrees = degrees.filter(F.col("key") != NULL_KEY)
    return (repos.join(h.packages.select("repo_id", "package"), "repo_id")
            .join(degrees, name_key("package") == F.col("key"), "left")
            .select("repo_id", "package", "stars",
                    F.coalesce("in_degree", F.lit(0)).cast("int").alias("dependents")))


def dependency_components(spark, root, t: int = PROBE_INSTANT):
    """Connected clusters of the dependency graph alive at instant t."""
    live = graph.edges_as_of(_history(spark, root).edges, t)
    return graph.connected_components(live)


def transitive_dependents(spark, root, t: int = PROBE_INSTANT):
    """Direct and transitive dependents of every library at instant t."""
    h = _history(spark, root)
    counts = graph.transitive_dependents(graph.edges_as_of(h.edges, t))
    return counts.join(h.vertices, "key").select(F.col("name").alias("package_id"),
                                                 "direct", "transitive")


def dependency_depth(spark, root, t: int = PROBE_INSTANT):
    """Per library at instant t: hops to its farthest dependent, and how many it has.

    A library broken at t affects packages up to `depth` links away; every
    distance is that of the shortest chain of live edges.
    """
    h = _history(spark, root)
    depth = graph.dependency_depth(graph.edges_as_of(h.edges, t))
    return depth.join(h.vertices, "key").select(F.col("name").alias("package_id"), "depth", "reach")


def export_graph_vertices(spark, root, folder: str | None = None):
    """Write the vertices as headerless CSV plus a header file; returns the rows written."""
    target = folder or work_dir(spark, "vertices-csv")
    sinks.export_vertices_csv(_history(spark, root).vertices, target)
    return sinks.read_export_csv(spark, target, "id string, label string, name string")


def export_graph_edges(spark, root, folder: str | None = None):
    """Write the edges as headerless CSV plus a header file; returns the rows written."""
    target = folder or work_dir(spark, "edges-csv")
    sinks.export_edges_csv(_history(spark, root).edges, target)
    return sinks.read_export_csv(spark, target, "start_id string, end_id string, type string")
