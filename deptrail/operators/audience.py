"""Who uses a library, for how long, and whether those packages are still worked on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deptrail.functions.names import NULL_KEY, UNKNOWN, name_key
from deptrail.functions.paths import first_two_segments
from deptrail.operators.activity import archive_lines, parse_events
from deptrail.operators.graph import connected_components, merge_spans
from deptrail.operators.sequence import next_in_buckets

DAY = 86_400


def retention(edges: DataFrame, end: int, days: int = 30) -> DataFrame:
    """Share of uses that last, by age in steps of `days`, as observed until `end` (epoch seconds).

    The product-limit estimate: a use still going on at `end` counts among
    those that could have ended for as long as it was seen, and not after.
    Lengths are counted within one step of age at a time, so a library with very
    many uses is spread over tasks; what later steps hold comes from a table with
    a row per library and step. Columns: key, age_days, at_risk, retained.
    """
    step = days * DAY
    until = F.least(F.coalesce("valid_to", F.lit(end)), F.lit(end))
    lengths = (edges.filter((F.col("dst") != NULL_KEY) & (F.col("valid_from") < end))
               .select(F.col("dst").alias("key"), (until - F.col("valid_from")).alias("length"),
                       F.coalesce(F.col("valid_to") <= end, F.lit(False)).cast("long").alias("ended"))
               .groupBy("key", "length").agg(F.count("*").alias("uses"), F.sum("ended").alias("ended"))
               .withColumn("step", F.ceil(F.col("length") / step)))
    full = F.when(F.col("length") == F.col("step") * step, F.col("uses")).otherwise(0)
    # A first step without uses stands for the ages before any use ended.
    steps = lengths.groupBy("key", "step").agg(F.sum("uses").alias("uses"), F.sum(full).alias("full"))
    steps = steps.unionByName(steps.select("key").distinct().selectExpr("key", "0L step", "0L uses", "0L full"))
    later = F.sum("uses").over(Window.partitionBy("key").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("later", F.coalesce(later, F.lit(0)))
    longer = F.sum("uses").over(Window.partitionBy("key", "step").orderBy(F.desc("length")))
    kept = (lengths.withColumn("longer", longer).join(steps.select("key", "step", "later"), ["key", "step"])
            .groupBy("key", "step").agg(F.product(1 - F.col("ended") / (F.col("longer") + F.col("later"))).alias("kept")))
    order = Window.partitionBy("key").orderBy("step")
    ages = (steps.join(kept, ["key", "step"], "left")
            .withColumn("retained", F.product(F.coalesce("kept", F.lit(1.0))).over(order))
            .withColumn("until", F.coalesce(F.lead("step").over(order) - 1, "step")).filter("until > 0")
            .select("key", "step", "later", "full", "retained", F.explode(F.expr("sequence(greatest(step, 1), until)")).alias("age")))
    at_risk = F.col("later") + F.when(F.col("age") == F.col("step"), F.col("full")).otherwise(0)
    return (ages.withColumn("at_risk", at_risk).filter("at_risk > 0")
            .select("key", (F.col("age") * days).cast("int").alias("age_days"), "at_risk", "retained"))


def pushed_months(lines: DataFrame) -> DataFrame:
    """The months (first day, UTC) in which each repository was pushed to: repo (lower case), month.

    Each event of the archive lines (file, line_no, line) counts once, as its earliest copy says.
    """
    first = F.min(F.struct("created_at", "file", "line_no", "type", "repo"))
    events = parse_events(archive_lines(lines)).filter("usable").groupBy("id").agg(first.alias("e"))
    seconds = F.unix_seconds("e.created_at")
    day = F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))
    return (events.filter("e.type = 'PushEvent'")
            .select(F.lower("e.repo").alias("repo"), F.trunc(day, "month").alias("month")).distinct())


def active_users(intervals: DataFrame, pushes: DataFrame, months: Column) -> DataFrame:
    """Per library and month: packages that use it as the month ends, and those of them still worked on.

    `months` is an array of first days; `pushes` holds the repositories (repo)
    pushed to in a month. A package is worked on if any of its repositories
    that use the library is. Columns: key, month, dependents, active_dependents.
    """
    ends = F.transform(months, lambda month: F.struct(
        month.alias("month"), (F.unix_date(F.add_months(month, 1)).cast("long") * DAY).alias("t")))
    alive = F.filter(ends, lambda end: (F.col("valid_from") <= end["t"])
                     & (F.col("valid_to").isNull() | (F.col("valid_to") > end["t"])))
    uses = (intervals.select(F.lower("repo_id").alias("repo"), name_key("package").alias("package"),
                             name_key("dependency").alias("key"), F.explode(alive).alias("end"))
            .filter((F.col("key") != NULL_KEY) & F.col("package").isNotNull())
            .select("repo", "package", "key", "end.month").distinct())
    return (uses.join(pushes.withColumn("pushed", F.lit(1)), ["repo", "month"], "left")
            .groupBy("key", "month", "package").agg(F.max("pushed").alias("pushed"))
            .groupBy("key", "month").agg(F.count("*").alias("dependents"), F.count("pushed").alias("active_dependents")))


def renamed_keys(snapshots: DataFrame, repositories: DataFrame) -> DataFrame:
    """Package keys that renames connect: key, library (one key that stands for all of them).

    `snapshots` holds valid snapshots (repo_id, _spread, seq, name). A name
    that differs from the one before it in the same repository is a rename,
    unless the repository is a fork. Snapshots without a name are passed over.
    """
    forks = repositories.filter("fork").select(first_two_segments(F.col("path")).alias("repo_id")).distinct()
    named = (snapshots.select("repo_id", "_spread", "seq", name_key("name").alias("key"))
             .filter(~F.col("key").isin(UNKNOWN, NULL_KEY)).join(forks, "repo_id", "left_anti"))
    renames = (next_in_buckets(named, ["repo_id"], "_spread", ["seq"], carry=["key"])
               .filter("key != next_key").select(F.col("key").alias("src"), F.col("next_key").alias("dst")).distinct())
    return connected_components(renames).select("key", F.col("component").alias("library"))


def under_one_name(vertices: DataFrame, edges: DataFrame, renamed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the dependency graph with all names of a renamed package as one."""
    def library(table: DataFrame, column: str) -> DataFrame:
        names = renamed.select(F.col("key").alias(column), F.col("library").alias("_library"))
        return table.join(names, column, "left").withColumn(column, F.coalesce("_library", column)).drop("_library")

    return (library(vertices, "key").groupBy("key").agg(F.min("name").alias("name")),
            merge_spans(library(library(edges, "src"), "dst"), ["src", "dst"]))
