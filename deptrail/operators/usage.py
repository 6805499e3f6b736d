"""Direct-dependent counts per library, at an instant and per day.

Daily counts avoid a range join between edges and a calendar: an edge is alive
at midnight of day d exactly when first_midnight(valid_from) <= d <
first_midnight(valid_to). Each edge therefore contributes +1 on one day and -1
on another; deltas are summed per (library, day) with map-side partial
aggregation (so a very popular library costs one row per day, not one per
dependent), and a running sum over each vertex's change days gives its count.
A vertex holds at most one row per day in the window, so no task ever sees
more than `days` rows of one library.
"""

from __future__ import annotations

import datetime as dt
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deptrail.functions.names import NULL_KEY, name_key
from deptrail.functions.times import first_midnight_at_or_after, unix_day
from deptrail.operators.graph import edges_as_of, in_degrees

USAGE_SCHEMA = T.StructType([
    T.StructField("package_id", T.StringType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_count", T.IntegerType()),
])


def reported_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices that get a usage row: all but the one keyed `null`."""
    return vertices.filter(F.col("key").isNotNull() & (F.col("key") != NULL_KEY))


def usage_as_of(vertices: DataFrame, edges: DataFrame, t: int) -> DataFrame:
    """Every reported vertex with its number of direct dependents at instant t (0 when none)."""
    degrees = in_degrees(edges_as_of(edges, t))
    return (reported_vertices(vertices).join(degrees, "key", "left")
            .select(F.col("name").alias("package_id"),
                    F.coalesce("in_degree", F.lit(0)).cast("int").alias("usage_count")))


def day_range(start_date, days_back: int) -> tuple[int, int] | None:
    """(first, last) unix day of `start_date` and the days_back - 1 days before it."""
    if days_back <= 0:
        return None
    last = unix_day(start_date)
    return last - days_back + 1, last


def daily_usage(vertices: DataFrame, edges: DataFrame, start_date, days_back: int = 3) -> DataFrame:
    """Counts at 00:00 UTC of `start_date` and the days_back - 1 days before it.

    One row per reported vertex and day, zeros included, counting the edges
    alive into the vertex. With merged edges that is the number of distinct
    dependents; given the original job's unmerged ranges, overlapping ranges
    each count.

    Only change points are shuffled: per (library, day) delta sums plus one
    marker row per vertex on the first day. A running sum over each vertex's
    change points gives its count from that day until the next change, and
    the day rows of each such segment are generated after the last shuffle,
    so the vertices x days output never crosses the network.
    """
    spark = vertices.sparkSession
    days = day_range(start_date, days_back)
    if days is None:
        return spark.createDataFrame([], USAGE_SCHEMA)
    first, last = days
    e = edges.filter(F.col("dst").isNotNull() & (F.col("dst") != NULL_KEY))
    on = F.greatest(first_midnight_at_or_after(F.col("valid_from")), F.lit(first))
    off = F.greatest(first_midnight_at_or_after(F.col("valid_to")), F.lit(first))
    no_name = F.lit(None).cast("string").alias("name")
    changes = (e.select(F.col("dst").alias("key"), on.alias("day"), F.lit(1).alias("delta"), no_name)
               .unionByName(e.filter(F.col("valid_to").isNotNull())
                            .select(F.col("dst").alias("key"), off.alias("day"),
                                    F.lit(-1).alias("delta"), no_name))
               .filter(F.col("day") <= last)
               .unionByName(reported_vertices(vertices).select(
                   "key", F.lit(first).alias("day"), F.lit(0).alias("delta"), "name"))
               .groupBy("key", "day").agg(F.sum("delta").alias("delta"),
                                          F.max("name").alias("name")))
    w = Window.partitionBy("key").orderBy("day")
    segments = changes.select(
        "key", "day",
        F.max("name").over(Window.partitionBy("key")).alias("name"),
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("usage_count"),
        F.coalesce(F.lead("day").over(w) - 1, F.lit(last)).alias("_until"))
    return (segments.filter(F.col("name").isNotNull())
            .select(F.col("name").alias("package_id"),
                    F.explode(F.sequence("day", "_until")).alias("_d"),
                    F.col("usage_count").cast("int").alias("usage_count"))
            .select("package_id", F.date_from_unix_date("_d").alias("usage_date"), "usage_count"))


def midnight_changes(edges: DataFrame, start: int, end: int) -> DataFrame:
    """How much each library's count changes at the midnight of each day, from unix day start to end.

    All uses already alive on day `start` count as changes of that day. Rows
    whose change is zero are left out. Columns: key, day, change.
    """
    used = edges.filter(F.col("dst").isNotNull() & (F.col("dst") != NULL_KEY))
    days = [F.struct(F.greatest(first_midnight_at_or_after(F.col(column)), F.lit(start)).alias("day"),
                     F.lit(change).alias("change")) for column, change in (("valid_from", 1), ("valid_to", -1))]
    return (used.select(F.col("dst").alias("key"), F.inline(F.array(*days))).filter(F.col("day") <= end)
            .groupBy("key", "day").agg(F.sum("change").alias("change")).filter("change != 0"))


def usage_changes(vertices: DataFrame, edges: DataFrame, start: int, end: int) -> DataFrame:
    """The days on which a library's count differs from the day before, which is 0 before `start`.

    A library's changes up to a day add up to its count that day. Columns:
    package_id, usage_date, usage_count, change.
    """
    so_far = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counts = midnight_changes(edges, start, end).withColumn("usage_count", F.sum("change").over(so_far))
    return (counts.join(reported_vertices(vertices), "key")
            .select(F.col("name").alias("package_id"), F.date_from_unix_date("day").alias("usage_date"),
                    F.col("usage_count").cast("int").alias("usage_count"), F.col("change").cast("int").alias("change")))


def revised_counts(edges: DataFrame, added: DataFrame, withdrawn: DataFrame, start: int, end: int) -> DataFrame:
    """Days on which counts differ from those published, where `added` edges replace `withdrawn` ones.

    `edges` are all current edges, `added` included. Days are only made out of
    the stretches that differ, after the last shuffle. Columns: key,
    usage_date, published_count, current_count, change.
    """
    changed = (midnight_changes(added, start, end)
               .unionByName(midnight_changes(withdrawn, start, end).withColumn("change", -F.col("change")))
               .groupBy("key", "day").agg(F.sum("change").alias("change")).filter("change != 0")
               .withColumn("current", F.lit(0)))
    current = (midnight_changes(edges, start, end).join(changed.select("key").distinct(), "key", "left_semi")
               .select("key", "day", F.lit(0).alias("change"), F.col("change").alias("current")))
    order = Window.partitionBy("key").orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = (changed.unionByName(current).groupBy("key", "day")
                 .agg(F.sum("change").alias("change"), F.sum("current").alias("current"))
                 .select("key", "day", F.sum("change").over(so_far).cast("int").alias("change"),
                         F.sum("current").over(so_far).cast("int").alias("current_count"),
                         F.coalesce(F.lead("day").over(order) - 1, F.lit(end)).alias("until")))
    return (stretches.filter("change != 0")
            .select("key", F.explode(F.sequence("day", "until")).alias("day"), "current_count", "change")
            .select("key", F.date_from_unix_date("day").alias("usage_date"),
                    (F.col("current_count") - F.col("change")).alias("published_count"), "current_count", "change"))


def daily_version_usage(vertices: DataFrame, version_edges: DataFrame, start_date,
                        days_back: int = 30) -> DataFrame:
    """Per library, declared version string and day: dependents at 00:00 UTC.

    `version_edges` are spans merged per (src, dst, version), so a dependent
    declaring one version in several repositories counts once, and one that
    moves from 1.0 to 2.0 leaves the 1.0 count the day after. Only positive
    counts get rows: versions are unbounded, so a vertices x versions x days
    grid is never built. As in `daily_usage`, only change points per
    (library, version, day) are shuffled and day rows are generated last.
    """
    spark = vertices.sparkSession
    schema = T.StructType([USAGE_SCHEMA["package_id"], T.StructField("version", T.StringType()),
                           USAGE_SCHEMA["usage_date"], USAGE_SCHEMA["usage_count"]])
    days = day_range(start_date, days_back)
    if days is None:
        return spark.createDataFrame([], schema)
    first, last = days
    e = version_edges.filter(F.col("dst").isNotNull() & (F.col("dst") != NULL_KEY))
    on = F.greatest(first_midnight_at_or_after(F.col("valid_from")), F.lit(first))
    off = F.greatest(first_midnight_at_or_after(F.col("valid_to")), F.lit(first))
    changes = (e.select(F.col("dst").alias("key"), "version", on.alias("day"), F.lit(1).alias("delta"))
               .unionByName(e.filter(F.col("valid_to").isNotNull())
                            .select(F.col("dst").alias("key"), "version", off.alias("day"),
                                    F.lit(-1).alias("delta")))
               .filter(F.col("day") <= last)
               .groupBy("key", "version", "day").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy("key", "version").orderBy("day")
    segments = (changes.select(
        "key", "version", "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("usage_count"),
        F.coalesce(F.lead("day").over(w) - 1, F.lit(last)).alias("_until"))
        .filter(F.col("usage_count") > 0))
    return (segments.join(reported_vertices(vertices).select("key", "name"), "key")
            .select(F.col("name").alias("package_id"), "version",
                    F.explode(F.sequence("day", "_until")).alias("_d"),
                    F.col("usage_count").cast("int").alias("usage_count"))
            .select("package_id", "version", F.date_from_unix_date("_d").alias("usage_date"),
                    "usage_count"))


def backfill_start(usage: DataFrame, today) -> dt.date:
    """The oldest stored day, or `today` when nothing is stored."""
    oldest = usage.agg(F.min("usage_date").alias("m")).first()["m"]
    return oldest if oldest is not None else dt.date.fromisoformat(str(today))


def backfill_dates(usage: DataFrame, today, days_back: int = 30) -> DataFrame:
    """The days_back days just before the oldest stored day (or before `today`)."""
    spark = usage.sparkSession
    schema = T.StructType([T.StructField("usage_date", T.DateType())])
    if days_back <= 0:
        return spark.createDataFrame([], schema)
    m = (usage.agg(F.min("usage_date").alias("m"))
         .select(F.coalesce("m", F.lit(str(today)).cast("date")).alias("m")))
    return m.select(F.explode(F.sequence(F.date_sub("m", 1), F.date_sub("m", days_back)))
                    .alias("usage_date"))


def lookup_usage(usage: DataFrame, ids: list[str]) -> DataFrame:
    """Stored rows of the libraries named exactly in `ids`."""
    return usage.filter(F.col("package_id").isin(ids))


def usage_series(usage: DataFrame, ids: list[str]) -> DataFrame:
    """Per requested id, its stored days (yyyy-MM-dd) and counts as two sorted parallel arrays."""
    spark = usage.sparkSession
    wanted = spark.createDataFrame([(i,) for i in ids], "id string")
    points = (lookup_usage(usage, ids)
              .groupBy(F.col("package_id").alias("id"))
              .agg(F.array_sort(F.collect_list(F.struct("usage_date", "usage_count"))).alias("_p")))
    p = F.coalesce(F.col("_p"), F.array().cast("array<struct<usage_date:date,usage_count:int>>"))
    # The id list comes from one search string, so it is small by construction.
    return (F.broadcast(wanted).join(points, "id", "left")
            .select("id", F.struct(
                F.transform(p, lambda x: F.date_format(x["usage_date"], "yyyy-MM-dd")).alias("dates"),
                F.transform(p, lambda x: x["usage_count"]).alias("usage")).alias("stats")))


def usage_matrix(usage: DataFrame, ids: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per stored date of any of `ids`, one count column per id.

    There are at least three columns; those without an id are NULL.
    """
    columns = columns or [f"c{i + 1}" for i in range(max(3, len(ids)))]
    picked = lookup_usage(usage, ids)
    return (picked.groupBy("usage_date")
            .agg(*[F.max(F.when(F.col("package_id") == i, F.col("usage_count"))).alias(c)
                   for i, c in zip_longest(ids, columns)]))


def usage_gaps(usage: DataFrame) -> DataFrame:
    """Days missing inside each library's stored span.

    Computed from consecutive stored days, so the work follows the number of
    stored rows and gaps, never the length of a span times the libraries.
    """
    w = Window.partitionBy("package_id").orderBy("usage_date")
    days = usage.select("package_id", "usage_date").distinct()
    nxt = days.select("package_id", "usage_date", F.lead("usage_date").over(w).alias("_next"))
    holes = nxt.filter(F.datediff("_next", "usage_date") > 1)
    return holes.select("package_id", F.explode(
        F.sequence(F.date_add("usage_date", 1), F.date_sub("_next", 1))).alias("usage_date"))


def missing_stretches(stored: DataFrame, last_day: int) -> DataFrame:
    """Runs of days without a row, from each id's first stored day up to unix day `last_day`.

    Columns: package_id, missing_from, missing_to (unix days).
    """
    days = stored.select("package_id", F.unix_date("usage_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("package_id").orderBy("day"))
    until = F.least(F.coalesce(following, F.lit(last_day + 1)), F.lit(last_day + 1)) - 1
    return (days.select("package_id", (F.col("day") + 1).alias("missing_from"), until.alias("missing_to"))
            .filter("missing_from <= missing_to"))


def constant_stretches(vertices: DataFrame, edges: DataFrame, start: int, end: int) -> DataFrame:
    """The counts of every reported vertex from unix day start to end, one row while they stay the same.

    Columns: key, same_from, same_to, usage_count.
    """
    changes = midnight_changes(edges, start, end).unionByName(
        reported_vertices(vertices).select("key", F.lit(start).alias("day"), F.lit(0).alias("change")))
    order = Window.partitionBy("key").orderBy("day")
    count = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (changes.groupBy("key", "day").agg(F.sum("change").alias("change"))
            .select("key", F.col("day").alias("same_from"), F.coalesce(F.lead("day").over(order) - 1, F.lit(end)).alias("same_to"),
                    count.cast("int").alias("usage_count")))


def fill_series(stored: DataFrame, vertices: DataFrame, edges: DataFrame, last_day) -> DataFrame:
    """The rows that stored series lack between their first day and `last_day`, counted from the graph.

    Ids whose key is no vertex get none. Runs of missing days meet runs of
    equal counts; days are only made out of what they share, after the shuffle.
    """
    end = unix_day(last_day)
    first = stored.agg(F.min(F.unix_date("usage_date"))).first()[0]
    missing = missing_stretches(stored, end).withColumn("key", name_key("package_id"))
    same = constant_stretches(vertices, edges, end if first is None else min(first, end), end)
    shared = (missing.join(same, "key").filter("missing_from <= same_to and same_from <= missing_to")
              .select("package_id", F.greatest("missing_from", "same_from").alias("from"),
                      F.least("missing_to", "same_to").alias("to"), "usage_count"))
    return (shared.select("package_id", F.explode(F.sequence("from", "to")).alias("day"), "usage_count")
            .select("package_id", F.date_from_unix_date("day").alias("usage_date"), "usage_count"))


def stored_series_summary(usage: DataFrame) -> DataFrame:
    """Per library: first and last stored day, days stored, last and peak count."""
    return usage.groupBy("package_id").agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max_by("usage_count", "usage_date").alias("last_count"),
        F.max("usage_count").alias("peak"))
