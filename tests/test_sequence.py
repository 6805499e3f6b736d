"""Numbering and pairing helpers against plain Python sorting."""

import random

from pyspark.sql import functions as F

from deptrail.functions.buckets import bucket_of, time_splits
from deptrail.operators.graph import merge_spans
from deptrail.operators.sequence import global_rank, number_and_pair, number_in_buckets, number_within


def rows(seed=7):
    rnd = random.Random(seed)
    out = []
    # One hot group holding most rows, two small ones; repeated times force ties.
    for g, n in (("hot", 400), ("a", 5), ("b", 1)):
        for i in range(n):
            out.append((g, rnd.randint(0, 60), f"c{rnd.randint(0, 10 ** 6):07d}-{i}", rnd.random()))
    return out


def expected(data):
    by_group = {}
    for g, t, c, v in data:
        by_group.setdefault(g, []).append((t, c, v))
    out = {}
    for g, items in by_group.items():
        items.sort()
        prev = None
        for seq, (t, c, v) in enumerate(items, start=1):
            out[(g, c)] = (seq, prev, items[0][1])
            prev = c
    return out


def test_number_and_pair_matches_sorting(spark):
    data = rows()
    df = spark.createDataFrame(data, "g string, t int, c string, v double")
    splits = time_splits(df, "t", 8)
    assert splits == sorted(splits)
    df = df.withColumn("_b", bucket_of(F.col("t"), splits))
    out = number_and_pair(df, ["g"], "_b", ["t", "c"], carry=["c"], first=["c"])
    got = {(r.g, r.c): (r.seq, r.prev_c, r.first_c) for r in out.collect()}
    assert got == expected(data)


def test_number_within_and_global_rank(spark):
    data = rows(11)
    df = spark.createDataFrame(data, "g string, t int, c string, v double")
    got = {(r.g, r.c): r.seq for r in number_within(df, ["g"], ["t", "c"]).collect()}
    assert got == {k: v[0] for k, v in expected(data).items()}
    ranked = sorted((r.pos, r.t, r.c) for r in global_rank(df, ["t", "c", "g"]).collect())
    assert [p for p, _, _ in ranked] == list(range(1, len(data) + 1))
    assert [(t, c) for _, t, c in ranked] == sorted((t, c) for _, t, c, _ in data)


def test_bucket_of_is_monotone(spark):
    splits = [3, 10, 10, 25]
    df = spark.range(-2, 40).withColumn("b", bucket_of(F.col("id"), sorted(set(splits))))
    got = [r.b for r in df.orderBy("id").collect()]
    assert got == sorted(got) and got[0] == 0 and got[-1] == 3


def test_next_in_buckets_matches_sorting(spark):
    from deptrail.operators.sequence import next_in_buckets
    data = rows(5)
    df = spark.createDataFrame(data, "g string, t int, c string, v double")
    df = df.withColumn("_b", bucket_of(F.col("t"), time_splits(df, "t", 6)))
    got = {(r.g, r.c): r.next_c for r in next_in_buckets(df, ["g"], "_b", ["t", "c"], ["c"]).collect()}
    want = {}
    by_group = {}
    for g, t, c, v in data:
        by_group.setdefault(g, []).append((t, c))
    for g, items in by_group.items():
        items.sort()
        for i, (t, c) in enumerate(items):
            want[(g, c)] = items[i + 1][1] if i + 1 < len(items) else None
    assert got == want


def _union(spans):
    out = []
    for a, b in sorted(spans, key=lambda x: (x[0], float("inf") if x[1] is None else x[1])):
        bb = float("inf") if b is None else b
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], bb)
        else:
            out.append([a, bb])
    return sorted((a, None if b == float("inf") else b) for a, b in out)


def test_merge_spans_in_buckets_matches_union(spark):
    from deptrail.operators.graph import merge_spans
    rnd = random.Random(3)
    data = []
    for g, n in (("hot", 300), ("x", 4), ("y", 1)):
        for _ in range(n):
            a = rnd.randint(0, 500)
            b = None if rnd.random() < 0.02 else a + rnd.randint(0, 12)
            data.append((g, a, b))
    df = spark.createDataFrame(data, "g string, valid_from bigint, valid_to bigint")
    splits = time_splits(df, "valid_from", 7)
    df = df.withColumn("_b", bucket_of(F.col("valid_from"), splits))
    for bucket in (None, "_b"):
        got = {}
        for r in merge_spans(df, ["g"], bucket).collect():
            got.setdefault(r.g, []).append((r.valid_from, r.valid_to))
        for g in got:
            assert sorted(got[g], key=lambda x: (x[0], x[1] is None, x[1] or 0)) == \
                _union([(a, b) for gg, a, b in data if gg == g])


def test_piece_tables_are_not_broadcast(spark):
    rows = spark.range(40).selectExpr("id % 2 as k", "id div 10 as b", "id as t")
    numbered = number_in_buckets(rows, ["k"], "b", ["t"])
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.k, r.seq, r.t) for r in numbered.collect()) == [
        (k, n + 1, 2 * n + k) for k in range(2) for n in range(20)]


def test_merging_spans_broadcasts_no_piece_tables(spark):
    # Spans [0, 2), [2, 4) and so on touch and so form one, whatever their buckets.
    spans = spark.range(20).selectExpr("'a' as k", "id div 5 as b", "2 * id as valid_from", "2 * id + 2 as valid_to")
    merged = merge_spans(spans, ["k"], "b")
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in merged.collect()] == [("a", 0, 40)]
