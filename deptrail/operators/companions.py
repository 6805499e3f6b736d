"""Which libraries are declared together, and which take the place of others."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deptrail.functions.names import NULL_KEY, name_key
from deptrail.operators.graph import connected_components
from deptrail.operators.sequence import global_rank

# Executors get the functions themselves and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Libraries of a long list that one row pairs with those after them.
STRIDE = 64

#: Libraries in use, and pairs of libraries, that meet in one task when candidates are scored.
SHARE_ENTRIES, PART_PAIRS = 200_000, 1_000_000

#: Scores that such a task holds at a time.
CELLS = 500_000


def library_keys(deps: Column) -> Column:
    """The distinct library keys of a dependency map, sorted, without the key `null`."""
    return F.array_sort(F.array_distinct(F.filter(F.transform(F.map_keys(deps), name_key), lambda key: key != NULL_KEY)))


def replacements(pairs: DataFrame) -> DataFrame:
    """Libraries taken up in the commit that dropped another one.

    `pairs` holds valid snapshots (package, deps) with the set before them
    (prev_deps, null for the first). A package counts once for each pair of
    libraries, however often it or its forks switched. Columns: dropped,
    taken_up (keys), packages, dropped_by (packages that ever dropped it).
    """
    sets = (pairs.filter("prev_deps is not null")
            .select(name_key("package").alias("package"), library_keys(F.col("prev_deps")).alias("before"),
                    library_keys(F.col("deps")).alias("after")).filter("before != after"))
    switches = (sets.select("package", F.explode(F.array_except("before", "after")).alias("dropped"),
                            F.array_except("after", "before").alias("new")).distinct())
    droppers = switches.groupBy("dropped").agg(F.count_distinct("package").alias("dropped_by"))
    return (switches.select("package", "dropped", F.explode("new").alias("taken_up"))
            .groupBy("dropped", "taken_up").agg(F.count_distinct("package").alias("packages")).join(droppers, "dropped"))


def together(latest: DataFrame) -> DataFrame:
    """Pairs of libraries that a package declares in one latest snapshot (package, deps).

    A list of n libraries has n * (n - 1) / 2 pairs, so long ones are dealt out
    in strides before they are paired and no task makes all pairs of one.
    Columns: a, b (keys, a < b), together, packages_a, packages_b, similarity.
    """
    sets = latest.select(name_key("package").alias("package"), library_keys(F.col("deps")).alias("keys")).distinct()
    users = (sets.select("package", F.explode("keys").alias("key")).groupBy("key")
             .agg(F.count_distinct("package").alias("packages")))
    starts = F.sequence(F.lit(1), F.size("keys") - 1, F.lit(STRIDE))
    strides = (sets.filter(F.size("keys") > 1).select("package", "keys", F.explode(starts).alias("start"))
               .select("package", "start", F.expr("slice(keys, start, size(keys))").alias("keys"))
               .repartition("package", "start"))
    firsts = strides.select("package", "keys", F.posexplode(F.slice("keys", 1, STRIDE)).alias("at", "a"))
    pairs = (firsts.select("package", "a", F.explode(F.expr("slice(keys, at + 2, size(keys))")).alias("b"))
             .groupBy("a", "b").agg(F.count_distinct("package").alias("together")))
    return (pairs.join(users.select(F.col("key").alias("a"), F.col("packages").alias("packages_a")), "a")
            .join(users.select(F.col("key").alias("b"), F.col("packages").alias("packages_b")), "b")
            .withColumn("similarity", F.col("together") / (F.col("packages_a") + F.col("packages_b") - F.col("together"))))


def recommended(latest: DataFrame, pairs: DataFrame, names: DataFrame, most: int = 10) -> DataFrame:
    """The libraries that go best with those each repository uses and that it does not use yet.

    `latest` holds repo_id, package and deps; `pairs` comes from `together`;
    `names` has the display name of each key. A library scores the sum of its
    similarity to every library in use. Repositories with one package name and
    one set, such as forks, are worked out once. Columns: repo_id, rank, name, score.

    Nearly every library is a candidate for nearly every repository. So a share
    of the repositories meets a share of the candidates in one task, which has
    all that their scores sum up, and only the best of them leave it.
    """
    users = latest.select("repo_id", name_key("package").alias("own"), library_keys(F.col("deps")).alias("keys"))
    users = users.withColumn("user", F.sha2(F.to_json(F.struct("own", "keys")), 256))
    places = global_rank(names.select("key", "name"), ["name"], "place").withColumn("place", F.col("place").cast("int"))

    def placed(table: DataFrame, column: str, how: str = "inner") -> DataFrame:
        return table.join(places.select(F.col("key").alias(column), F.col("place").alias(f"{column}_place")), column, how)

    used = placed(users.select("user", "own", F.explode("keys").alias("key")).distinct(), "key")
    sets = placed(used.groupBy("user", "own").agg(F.collect_list("key_place").alias("used")), "own", "left")
    # Similarities are whole numbers of 10^-18, so sums do not depend on the order.
    exact = (F.col("similarity").cast("decimal(19,18)") * F.lit(10**18).cast("decimal(19,0)")).cast("long")
    near = placed(placed(pairs.select("a", "b", exact.alias("similarity")), "a"), "b")
    near = near.select(F.inline(F.array(*[
        F.struct(F.col(f"{one}_place").alias("key"), F.col(f"{two}_place").alias("other"), "similarity")
        for one, two in ("ab", "ba")]))).checkpoint(eager=True)
    sets = sets.select("user", "used", F.coalesce("own_place", F.lit(0)).alias("own")).checkpoint(eager=True)
    entries = sets.agg(F.sum(F.size("used"))).first()[0] or 0
    shares, parts = entries // SHARE_ENTRIES + 1, near.count() // PART_PAIRS + 1

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    sets = sets.select("*", F.pmod(F.xxhash64("user"), F.lit(shares)).cast("int").alias("share"), every(parts).alias("part"))
    near = near.select("*", F.pmod("other", F.lit(parts)).alias("part"), every(shares).alias("share"))
    scores = sets.groupBy("share", "part").cogroup(near.groupBy("share", "part")).applyInPandas(
        lambda some, links: _best_candidates(some, links, most), "user string, place int, score double")
    best = Window.partitionBy("user").orderBy(F.desc("score"), "place")
    top = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).join(places, "place")
    return users.select("repo_id", "user").join(top, "user").select("repo_id", "rank", "name", "score")


def _best_candidates(sets: pd.DataFrame, near: pd.DataFrame, most: int) -> pd.DataFrame:
    """The `most` best of the candidates in `near` (key, other, similarity) for each set (user, own, used).

    Scores are rounded to six decimals; of equal ones the smaller place is better.
    """
    near = near.sort_values("key")
    keys = near["key"].to_numpy()
    others, other = np.unique(near["other"].to_numpy(), return_inverse=True)
    # Two parts of nine digits each, whose sums a double holds exactly.
    high, low = (part.astype(float) for part in np.divmod(near["similarity"].to_numpy(), 10**9))
    found = []
    step = max(1, CELLS // max(1, len(others)))
    for at in range(0, len(sets) if len(others) else 0, step):
        some = sets.iloc[at:at + step]
        shape = len(some), len(others)
        used = np.concatenate(some["used"].to_numpy())
        row = np.repeat(np.arange(len(some)), some["used"].map(len))
        first, last = np.searchsorted(keys, used, "left"), np.searchsorted(keys, used, "right")
        length = last - first
        link = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
        cell = np.repeat(row, length) * len(others) + other[link]
        sums = [np.bincount(cell, part[link], shape[0] * shape[1]).astype(np.int64).reshape(shape) for part in (high, low)]
        score = np.where(sums[0] + sums[1] > 0, (sums[0] + sums[1] // 10**9 + 500) // 1000, -1)
        for rows, places in ((row, used), (np.arange(len(some)), some["own"].to_numpy())):
            spot = np.minimum(np.searchsorted(others, places), len(others) - 1)
            hit = others[spot] == places
            score[rows[hit], spot[hit]] = -1
        order = score * len(others) - np.arange(len(others))
        top = np.argpartition(-order, min(most, len(others)) - 1, axis=1)[:, :most]
        line = np.repeat(np.arange(len(some)), top.shape[1])
        value, place = score[line, top.ravel()], others[top.ravel()]
        kept = value >= 0
        found.append(pd.DataFrame({"user": some["user"].to_numpy()[line[kept]], "place": place[kept], "score": value[kept] / 1e6}))
    return pd.concat(found) if found else pd.DataFrame(columns=["user", "place", "score"], dtype=object)


def communities(pairs: DataFrame, least: int = 2) -> DataFrame:
    """Libraries grouped with the one that each goes with best.

    Every library is tied to the library most similar to it among those that at
    least `least` packages use with it (of equal ones that with more shared
    packages, then the first key); what such ties connect is a community.
    `core` is its most used library. A library without ties is left out.
    Columns: key, core, members, packages.
    """
    strong = pairs.filter(F.col("together") >= least)
    sides = [strong.select(F.col(one).alias("key"), F.col(two).alias("other"), "similarity", "together",
                           F.col(f"packages_{one}").alias("packages")) for one, two in ("ab", "ba")]
    best = F.min(F.struct((-F.col("similarity")).alias("s"), (-F.col("together")).alias("t"), "other"))["other"]
    ties = sides[0].unionByName(sides[1]).groupBy("key").agg(best.alias("other"), F.max("packages").alias("packages"))
    ties = ties.checkpoint(eager=True)
    parts = connected_components(ties.select(F.col("key").alias("src"), F.col("other").alias("dst")))
    members = ties.join(parts, "key").select("key", "component", "size", "packages")
    cores = members.groupBy("component").agg(F.min(F.struct((-F.col("packages")).alias("p"), "key"))["key"].alias("core"))
    return members.join(cores, "component").select("key", "core", F.col("size").alias("members"), "packages")
