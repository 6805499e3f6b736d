"""The time-aware dependency graph.

Events become half-open spans `[valid_from, valid_to)` during which a
dependent declared a library; spans of one (dependent key, library key) pair
are merged into maximal unbroken edges. Vertices are all package and library
names, one per normalised key.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deptrail.functions.names import name_key
from deptrail.operators.sequence import beside_pieces, dealt, next_in_buckets

# Stands in for an open end while merging spans; `max` would skip a NULL.
OPEN_END = 9223372036854775807


def usage_intervals(events: DataFrame, group=("repo_id", "dependency"),
                    order=("time", "seq", "commit"), dependent="package",
                    bucket: str | None = None, parts: int | None = None) -> DataFrame:
    """Spans during which each (repository, dependency) was declared.

    Events of a group are taken in `order`; every event other than `removed`
    opens a span that the next event closes (open when it is the last).
    Empty or inverted spans are dropped. Columns: group columns, package,
    version, valid_from, valid_to.

    With `bucket`, the name of a column non-decreasing in the order (a time
    bucket), a group is processed in pieces so that one long history is not
    one task; each span keeps the bucket of the event that opened it. `parts`
    is the number of tasks that share the events.
    """
    dependent_col = [] if "package" in group else [F.col(dependent).alias("package")]
    if bucket is None:
        w = Window.partitionBy(*group).orderBy(*order)
        nxt = F.lead("time").over(w)
        spans = events.select(*group, *dependent_col, "version", "event",
                              F.col("time").alias("valid_from"), nxt.alias("valid_to"))
    else:
        spans = (next_in_buckets(events, list(group), bucket, list(order), carry=["time"], parts=parts)
                 .select(*group, *dependent_col, "version", "event", bucket,
                         F.col("time").alias("valid_from"), F.col("next_time").alias("valid_to")))
    return (spans.filter((F.col("event") != "removed")
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .drop("event"))


def merge_spans(spans: DataFrame, keys: list[str], bucket: str | None = None,
                parts: int | None = None) -> DataFrame:
    """Merge overlapping or touching spans per group of `keys` into maximal spans.

    Input columns: keys, valid_from, valid_to (NULL is open). An open end
    absorbs everything after its start. Gaps and islands: a span starts an
    island when no earlier span of the group reaches its start; an island is
    then named by its first start and collapsed.

    With `bucket`, the name of a column non-decreasing in valid_from (spans
    with equal starts always merge, so ties may fall in any bucket), a group
    is handled in pieces:
    each piece learns from a one-row-per-piece table how far earlier pieces
    reach and which island they leave open, so one long group is not one task.
    `parts` is the number of tasks that share the pieces.
    """
    s = spans.select(*keys, "valid_from",
                     F.coalesce("valid_to", F.lit(OPEN_END)).alias("_to"),
                     *([F.col(bucket).alias("_b")] if bucket is not None else []))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy("valid_from", "_to")
        reach = F.max("_to").over(w.rowsBetween(Window.unboundedPreceding, -1))
        marked = s.select("*", F.when(reach.isNull() | (reach < F.col("valid_from")),
                                      F.col("valid_from")).alias("_sv"))
        island = F.max("_sv").over(w.rowsBetween(Window.unboundedPreceding, 0))
        named = marked.select(*keys, "valid_from", "_to", island.alias("_island"))
    else:
        s = dealt(s, parts, [*keys, "_b"])
        w = Window.partitionBy(*keys, "_b").orderBy("valid_from", "_to")
        upto = w.rowsBetween(Window.unboundedPreceding, -1)
        earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        r1 = s.select("*", F.max("_to").over(upto).alias("_reach_here"))
        reach_before = (r1.groupBy(*keys, "_b").agg(F.max("_to").alias("_m"))
                        .select(*keys, "_b", F.max("_m").over(earlier).alias("_reach_before")))
        r2 = beside_pieces(r1, reach_before, [*keys, "_b"])
        reach = F.greatest("_reach_here", "_reach_before")
        r2 = r2.select(*keys, "_b", "valid_from", "_to",
                       F.when(reach.isNull() | (reach < F.col("valid_from")),
                              F.col("valid_from")).alias("_sv"))
        r3 = r2.select("*", F.max("_sv").over(w.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("_island_here"))
        open_before = (r3.groupBy(*keys, "_b").agg(F.max("_sv").alias("_m"))
                       .select(*keys, "_b", F.max("_m").over(earlier).alias("_island_before")))
        named = (beside_pieces(r3, open_before, [*keys, "_b"])
                 .select(*keys, "valid_from", "_to",
                         F.coalesce("_island_here", "_island_before").alias("_island")))
    merged = named.groupBy(*keys, "_island").agg(
        F.min("valid_from").alias("valid_from"), F.max("_to").alias("_to"))
    return merged.select(*keys, "valid_from",
                         F.when(F.col("_to") != OPEN_END, F.col("_to")).alias("valid_to"))


def stitch_edges(intervals: DataFrame, src: str = "package", dst: str = "dependency",
                 bucket: str | None = None, by: tuple[str, ...] = (),
                 parts: int | None = None) -> DataFrame:
    """Merge overlapping or touching spans per (src key, dst key) into edges.

    Identical spans (forks copy a repository's history) are dropped before the
    shuffle. Columns: src, dst, valid_from, valid_to (NULL when open).
    `bucket`, a column non-decreasing in valid_from, splits long groups, and
    `parts` deals them out, as in `merge_spans`. Columns in `by` (such as the
    declared version) are kept and become part of the merge key, giving one
    edge set per value.
    """
    spans = (intervals.select(name_key(src).alias("src"), name_key(dst).alias("dst"), *by,
                              "valid_from", "valid_to", *([bucket] if bucket else []))
             .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .distinct())
    return merge_spans(spans, ["src", "dst", *by], bucket, parts)


def package_vertices(packages: DataFrame, events: DataFrame,
                     package_col: str = "package", dependency_col: str = "dependency") -> DataFrame:
    """One vertex per normalised key; its display name is the smallest spelling."""
    names = (packages.select(F.col(package_col).alias("name"))
             .unionByName(events.select(F.col(dependency_col).alias("name"))))
    return (names.filter(F.col("name").isNotNull())
            .groupBy(name_key("name").alias("key")).agg(F.min("name").alias("name")))


def name_collisions(packages: DataFrame, events: DataFrame) -> DataFrame:
    """Keys reached by several spellings, with the repositories using them."""
    names = (packages.select("repo_id", F.col("package").alias("name"))
             .unionByName(events.select("repo_id", F.col("dependency").alias("name"))))
    by_key = names.groupBy(name_key("name").alias("key")).agg(
        F.array_sort(F.collect_set("name")).alias("spellings"),
        F.count_distinct("repo_id").alias("repos"))
    return (by_key.filter(F.size("spellings") >= 2)
            .select("key", "spellings", F.size("spellings").alias("n_spellings"), "repos"))


def edges_as_of(edges: DataFrame, t: int) -> DataFrame:
    """Edges alive at instant t: valid_from <= t < valid_to (NULL is open)."""
    return edges.filter((F.col("valid_from") <= F.lit(t))
                        & (F.col("valid_to").isNull() | (F.lit(t) < F.col("valid_to"))))


def in_degrees(live_edges: DataFrame) -> DataFrame:
    """Distinct dependents per library among live edges; vertices with none are omitted.

    Merged spans of one pair never overlap, so at an instant each dependent
    has at most one live edge to a library and a row count is exact.
    """
    return live_edges.groupBy(F.col("dst").alias("key")).agg(F.count(F.lit(1)).alias("in_degree"))


def edge_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with the display names of both ends."""
    s = vertices.select(F.col("key").alias("src"), F.col("name").alias("src_name"))
    d = vertices.select(F.col("key").alias("dst"), F.col("name").alias("dst_name"))
    return (edges.join(s, "src").join(d, "dst")
            .select("src_name", "dst_name", "valid_from", "valid_to"))


def graph_stats(packages: DataFrame, vertices: DataFrame, edges: DataFrame,
                events: DataFrame, t: int) -> DataFrame:
    """One row: repositories, packages, vertices, edges, live edges at t, events."""
    live = ((F.col("valid_from") <= t)
            & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    # Each table contributes (statistic, value) rows from its own global
    # aggregate; one final aggregate over those few rows lays them side by side.
    parts = [
        packages.agg(F.count(F.lit(1)).alias("repositories"),
                     F.count_distinct("package").alias("packages")),
        vertices.agg(F.count(F.lit(1)).alias("vertices")),
        edges.agg(F.count(F.lit(1)).alias("edges"), F.count_if(live).alias("live_edges")),
        events.agg(F.count(F.lit(1)).alias("events")),
    ]
    stats = None
    for part in parts:
        rows = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in part.columns]),
            F.array(*[F.col(c).cast("long") for c in part.columns]))).alias("stat", "value"))
        stats = rows if stats is None else stats.unionByName(rows)
    names = ["repositories", "packages", "vertices", "edges", "live_edges", "events"]
    return stats.agg(*[F.max(F.when(F.col("stat") == n, F.col("value"))).alias(n) for n in names])


def pairwise_ranges(flat: DataFrame, group=("package", "dependency"), order=("seq",)) -> DataFrame:
    """Ranges of the original job: from adjacent event pairs, without merging.

    A lone event is live from its time for ever, whatever its kind. Each
    adjacent pair (e1 at t1, e2 at t2) gives: new or updated then updated,
    [t1, t2) and [t2, open); new or updated then removed, [t1, t2); removed
    then removed, [t2, open); anything else, [t1, open). Ranges that end at or
    before their start are dropped. Columns: group columns, valid_from, valid_to.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    whole = Window.partitionBy(*group)
    x = flat.select(*group, F.col("event").alias("e1"), F.col("time").alias("t1"),
                    F.lead("event").over(w).alias("e2"), F.lead("time").over(w).alias("t2"),
                    F.count(F.lit(1)).over(whole).alias("_n"))
    live = F.col("e1").isin("new", "updated")
    never = F.lit(None).cast("bigint")

    def span(a, b):
        return F.struct(a.alias("valid_from"), b.alias("valid_to"))

    ranges = (F.when(F.col("_n") == 1, F.array(span(F.col("t1"), never)))
              .when(F.col("e2").isNull(), F.array().cast("array<struct<valid_from:bigint,valid_to:bigint>>"))
              .when(live & (F.col("e2") == "updated"),
                    F.array(span(F.col("t1"), F.col("t2")), span(F.col("t2"), never)))
              .when(live & (F.col("e2") == "removed"), F.array(span(F.col("t1"), F.col("t2"))))
              .when((F.col("e1") == "removed") & (F.col("e2") == "removed"),
                    F.array(span(F.col("t2"), never)))
              .otherwise(F.array(span(F.col("t1"), never))))
    out = x.select(*group, F.inline(ranges))
    return out.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph of `edges` (src, dst).

    Alternates two star steps until nothing changes: every vertex hands its
    larger neighbours to the smallest vertex it knows, then its smaller ones.
    Each component shrinks to a star around its smallest key, in a number of
    rounds that grows with the logarithm of the graph, also for long chains.
    A step is a grouped minimum (partially aggregated, so hubs cost one row per
    task) and a join, and is checkpointed so lineage stays one step deep.
    Columns: key, component, size.
    """
    known = edges.select("src", "dst").dropna()
    vertices = known.select(F.explode(F.array("src", "dst")).alias("key")).distinct()
    stars = known.filter("src != dst").distinct().checkpoint(eager=True)
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        stars = _to_smallest(both, F.col("dst") > F.col("src"))
        downward = stars.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        stars = _to_smallest(downward, F.lit(True))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = (vertices.join(stars.select(F.col("src").alias("key"), F.col("dst").alias("label")),
                            "key", "left").withColumn("label", F.coalesce("label", "key"))
              .checkpoint(eager=True))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("key", F.col("label").alias("component"), "size")


def _to_smallest(links: DataFrame, moved: Column) -> DataFrame:
    """Link each src, and those of its neighbours that `moved` picks, to the smallest of them."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("_dst")).select(
        "src", F.least("src", "_dst").alias("_smallest"))
    linked = links.join(smallest, "src")
    return (linked.filter(moved).select(F.col("dst").alias("src"), F.col("_smallest").alias("dst"))
            .unionByName(smallest.select("src", F.col("_smallest").alias("dst")))
            .filter("src != dst").distinct().checkpoint(eager=True))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs of `edges` with both ends known, checkpointed."""
    return (edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .distinct().checkpoint(eager=True))


def reachable_pairs(pairs: DataFrame) -> DataFrame:
    """Every (src, dst) with src != dst where src reaches dst, and the fewest hops it takes.

    Most packages have no dependents. Nothing reaches another vertex through
    them, so they are left out of the search: what such a package reaches is
    what its direct dependencies reach, found in one step at the end.

    Among the others, pairs are built semi-naively, one breadth-first layer per
    round: each round extends only the pairs found in the previous round by one
    edge and keeps those not yet known, so the new pairs are exactly those
    `hops` edges apart and a cycle ends the search instead of looping. Each
    round is checkpointed, so lineage stays one round deep; the rounds end when
    none finds a new pair. Columns: src, dst, hops.
    """
    used = pairs.select(F.col("dst").alias("src")).distinct()
    inner = pairs.join(used, "src", "left_semi").checkpoint(eager=True)
    outer = pairs.join(used, "src", "left_anti").withColumn("hops", F.lit(1))
    known = _reachable(inner)
    further = (outer.select("src", F.col("dst").alias("v"))
               .join(known.select(F.col("src").alias("v"), "dst", (F.col("hops") + 1).alias("hops")), "v")
               .select("src", "dst", "hops"))
    return known.unionByName(outer.unionByName(further).groupBy("src", "dst").agg(F.min("hops").alias("hops")))


def _reachable(pairs: DataFrame) -> DataFrame:
    """The pairs (src, dst, hops) that the rounds of `reachable_pairs` find."""
    known = (pairs.filter(F.col("src") != F.col("dst")).withColumn("hops", F.lit(1))
             .checkpoint(eager=True))
    frontier = known
    edge = pairs.select(F.col("src").alias("v"), F.col("dst").alias("w"))
    for hops in itertools.count(2):
        # (u reaches v) and (v depends on w) means u reaches w.
        step = (frontier.select(F.col("src").alias("u"), F.col("dst").alias("v"))
                .join(edge, "v")
                .select(F.col("u").alias("src"), F.col("w").alias("dst"))
                .filter(F.col("src") != F.col("dst")).distinct())
        fresh = (step.join(known, ["src", "dst"], "left_anti").withColumn("hops", F.lit(hops))
                 .checkpoint(eager=True))
        if fresh.limit(1).count() == 0:
            return known
        known = known.unionByName(fresh).checkpoint(eager=True)
        frontier = fresh


def transitive_dependents(edges: DataFrame) -> DataFrame:
    """Per vertex with incoming edges: direct and transitive distinct dependents.

    Transitive dependents come from `reachable_pairs`; a vertex never counts
    as its own dependent. Columns: key, direct, transitive.
    """
    e = edge_pairs(edges)
    known = reachable_pairs(e)
    direct = e.groupBy(F.col("dst").alias("key")).agg(F.count(F.lit(1)).alias("direct"))
    trans = known.groupBy(F.col("dst").alias("key")).agg(F.count(F.lit(1)).alias("transitive"))
    return direct.join(trans, "key", "left").select(
        "key", "direct", F.coalesce("transitive", F.lit(0)).alias("transitive"))


def dependency_depth(edges: DataFrame) -> DataFrame:
    """Per vertex with a dependent other than itself: how far breakage would travel.

    depth is the largest number of hops between the vertex and any package
    depending on it, each over its shortest chain (1 when every dependent is
    direct); reach is the number of those dependents. Columns: key, depth, reach.
    """
    known = reachable_pairs(edge_pairs(edges))
    return known.groupBy(F.col("dst").alias("key")).agg(
        F.max("hops").cast("int").alias("depth"), F.count(F.lit(1)).alias("reach"))


def importance(vertices: DataFrame, pairs: DataFrame, damping: float = 0.85, precision: float = 1e-5) -> DataFrame:
    """PageRank of every vertex over distinct (src, dst) pairs, src handing its score to dst.

    A vertex that no edge leaves hands its score to all alike. That only scales
    the solution, so the iteration leaves it out and the scores are made to sum
    to 1 at the end. What a round still changes, relative to the share that each
    vertex has by itself, bounds the relative error of every score; the rounds
    end once that is at most `precision`. Columns: key, dependents, score.
    """
    out = pairs.groupBy("src").agg((F.lit(damping) / F.count("*")).alias("share"))
    links = pairs.join(out, "src").checkpoint(eager=True)
    weights = (vertices.select("key").join(pairs.groupBy(F.col("dst").alias("key")).agg(F.count("*").alias("dependents")), "key", "left")
               .select("key", F.coalesce("dependents", F.lit(0)).alias("dependents"), F.lit(1.0).alias("weight"))
               .checkpoint(eager=True))
    while True:
        received = (links.join(weights.select(F.col("key").alias("src"), "weight"), "src")
                    .groupBy(F.col("dst").alias("key")).agg(F.sum(F.col("share") * F.col("weight")).alias("received")))
        moved = (weights.join(received, "key", "left")
                 .withColumn("next", 1 + F.coalesce("received", F.lit(0.0)))
                 .select("key", "dependents", F.col("next").alias("weight"), F.abs(F.col("next") - F.col("weight")).alias("change"))
                 .checkpoint(eager=True))
        weights = moved.drop("change")
        total, change = moved.agg(F.sum("weight"), F.max("change")).first()
        if total is None or change <= precision:
            return weights.select("key", "dependents", (F.col("weight") / F.lit(total)).alias("score"))
