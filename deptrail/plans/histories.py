"""Jobs over history documents: the batch hand-off between snapshots and usage.

`build_histories` turns landed snapshot files into one nested document per
package; `build_usage` turns history files into daily direct-dependent counts;
`backfill_usage` extends a stored usage series further into the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deptrail.functions.names import name_key
from deptrail.functions.times import as_date
from deptrail.operators import changes, documents, graph, usage
from deptrail.operators.sequence import global_rank
from deptrail.plans.history import ManifestHistory
from deptrail.session import checkpoint_dir, work_dir
from deptrail.sources import sinks, tables

# Last day of the reported series and its length, for the history jobs.
SERIES_END = "2016-12-31"
SERIES_DAYS = 30
TODAY = "2017-01-01"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return documents.scan_histories(tables.history_files(spark, root))


def scan_histories(spark, root):
    """Every history document of every file layout, numbered per file."""
    return _docs(spark, root)


def flatten_histories(spark, root):
    """One row per package, dependency and event of the history documents."""
    return documents.flatten_histories(_docs(spark, root))


def merge_histories(spark, root):
    """Documents sharing an exact name merged into one, all events kept."""
    return documents.merge_histories(_docs(spark, root))


def sort_histories(spark, root):
    """Each document with sorted dependencies and events, ranked by (name, path, doc_index)."""
    docs = documents.sort_histories(_docs(spark, root))
    ranked = global_rank(docs, [F.col("name").asc_nulls_first(), "path", "doc_index"])
    return ranked.select("path", "doc_index", "pos", "name", "source", "dependencies")


def dependency_counts(spark, root):
    """Distinct dependencies and events of each merged package."""
    return documents.dependency_counts(documents.merge_histories(_docs(spark, root)))


def history_events_by_kind(spark, root):
    """Events per kind, with unreadable times, before ingestion."""
    return documents.history_events_by_kind(documents.flatten_histories(_docs(spark, root)))


def nest_histories(spark, root):
    """One document per repository from its own change log."""
    h = ManifestHistory.from_root(spark, root)
    return documents.nest_histories(h.events, h.packages)


def build_histories_from(history: ManifestHistory) -> DataFrame:
    return documents.build_histories(history.events, history.packages)


def build_histories(spark, root, output_dir: str | None = None):
    """All landed snapshots to one nested history per package name.

    With `output_dir`, the documents are also written there as JSON Lines.
    """
    out = build_histories_from(ManifestHistory.from_root(spark, root))
    if output_dir:
        sinks.write_histories(out, output_dir)
    return out


def snapshot_status_counts(spark, root):
    """Files per non-ok status: the report a history build prints."""
    h = ManifestHistory.from_root(spark, root)
    return (h.statuses.filter(F.col("status") != "ok")
            .groupBy("status").agg(F.count(F.lit(1)).alias("files")))


def build_histories_as_coded(spark, root):
    """Histories with the original job's pairing and commit-id event order."""
    h = ManifestHistory.from_root(spark, root)
    events, packages = changes.as_coded_events(h.decoded)
    return documents.build_histories(events, packages, order_by_commit=True)


def write_histories(spark, root, output_dir: str | None = None):
    """Write build_histories as JSON Lines and read the folder back with the history reader."""
    out = build_histories(spark, root)
    folder = output_dir or work_dir(spark, "histories")
    sinks.write_histories(out, folder)
    back = documents.scan_histories(documents.read_history_lines(spark, folder))
    return back.select("name", "source", "dependencies")


# Width of the time buckets that split one (package, dependency) history into
# pieces: a week of epoch seconds.
BUCKET_SECONDS = 7 * 86400


def history_graph(docs: DataFrame, bucket_seconds: int = BUCKET_SECONDS):
    """(vertices, edges) of history documents, dependents being document names.

    Events with a non-integer time are ignored, `add` acts as `new`, and
    documents with the same exact name merge. Documents merged under one
    popular name can hold a large share of all events, so spans and their
    merging work per (package, dependency, week of event time) piece rather
    than per pair: the week never decreases along the event order.

    The flattened events and the spans are checkpointed: those steps read
    them in several branches, which would otherwise each parse the files again.
    """
    checkpoint_dir(docs.sparkSession)
    flat = documents.flatten_histories(docs).checkpoint(eager=True)
    ev = (flat.filter(F.col("time").isNotNull() & F.col("package").isNotNull())
          .withColumn("event", F.when(F.col("event") == "add", "new").otherwise(F.col("event")))
          .withColumn("_bucket", F.floor(F.col("time") / F.lit(bucket_seconds))))
    spans = graph.usage_intervals(ev, group=("package", "dependency"),
                                  order=("time", "commit", "seq", "path", "doc_index", "dep_pos"),
                                  dependent="package", bucket="_bucket").checkpoint(eager=True)
    edges = graph.stitch_edges(spans, bucket="_bucket")
    # A dependency is a vertex even if none of its events can be read.
    vertices = graph.package_vertices(docs.select(F.col("name").alias("package")),
                                      docs.select(F.explode("dependencies.name").alias("dependency")))
    return vertices, edges


def build_usage_from(docs: DataFrame, start_date=SERIES_END, days_back: int = SERIES_DAYS) -> DataFrame:
    vertices, edges = history_graph(docs)
    return usage.daily_usage(vertices, edges, start_date, days_back)


def build_usage(spark, root, start_date=SERIES_END, days_back: int = SERIES_DAYS,
                output_dir: str | None = None):
    """History files to daily direct-dependent counts of every vertex.

    With `output_dir`, the counts are also written there partitioned by
    usage_date; rewriting a day replaces just that day.
    """
    out = build_usage_from(_docs(spark, root), start_date, days_back)
    if output_dir:
        sinks.write_usage_files(out, output_dir)
    return out


def backfill_usage(spark, root, today=TODAY, days_back: int = SERIES_DAYS,
                   store_dir: str | None = None):
    """The days_back days before the oldest stored day, counted from history files.

    Reads the stored series (`usage_store` of `root`, or the partitioned files
    in `store_dir` when given); with `store_dir` the new days are also stored
    there, from the newest back, so a rerun adds the next older days and a
    restart after a stop neither duplicates nor skips any.
    """
    stored = (tables.usage_store(spark, root) if store_dir is None
              else sinks.read_usage_files(spark, store_dir))
    m = usage.backfill_start(stored, today)
    start = as_date(m) - dt.timedelta(days=1)
    out = build_usage_from(_docs(spark, root), start, days_back)
    if store_dir is not None:
        checkpoint_dir(spark)
        sinks.prepend_usage_days(out, store_dir, start, days_back)
    return out


def complete_usage_store(spark, root, last_day=SERIES_END, store_dir: str | None = None):
    """The days missing inside stored series and after their last day, counted from history files.

    Reads the stored series as `backfill_usage` does. With `store_dir` the new
    rows are also appended there; a run after a stopped one adds just what is
    still missing, and one after a complete run nothing.
    """
    stored = (tables.usage_store(spark, root) if store_dir is None
              else sinks.read_usage_files(spark, store_dir))
    vertices, edges = history_graph(_docs(spark, root))
    out = usage.fill_series(stored, vertices, edges, last_day)
    return out if store_dir is None else sinks.append_usage_files(out, store_dir)


def daily_usage_as_coded(spark, root, start_date=SERIES_END, days_back: int = SERIES_DAYS):
    """Daily counts from the original job's unmerged, possibly overlapping ranges."""
    events, packages = changes.as_coded_events(ManifestHistory.from_root(spark, root).decoded)
    hist = documents.build_histories(events, packages, order_by_commit=True)
    docs = hist.select(F.lit("as-coded").alias("path"), F.lit(0).alias("doc_index"),
                       "name", "source", "dependencies")
    # Both the ranges and the vertices read the events; the documents are built once.
    flat = documents.flatten_histories(docs).checkpoint(eager=True)
    ranges = graph.pairwise_ranges(flat, group=("package", "dependency"), order=("seq",))
    edges = ranges.select(F.col("package"), F.col("dependency"), "valid_from", "valid_to")
    keyed = edges.select(name_key("package").alias("src"), name_key("dependency").alias("dst"),
                         "valid_from", "valid_to")
    vertices = graph.package_vertices(packages, flat)
    return usage.daily_usage(vertices, keyed, start_date, days_back)
