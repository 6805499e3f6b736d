"""Number rows in order within a group, without putting a whole group in one task.

A window `row_number() OVER (PARTITION BY repo_id ORDER BY ...)` sends every
row of a repository to one task; a single hot repository then becomes one
straggler. Here the rows are range-partitioned on (group, order) instead, so a
hot group spans many partitions. The ordered partitions are checkpointed to
the shared checkpoint folder, which fixes partition contents and cuts lineage,
and each row's number is its position inside its partition plus the sizes of
the same group's pieces in earlier partitions. Only one small row per
(partition, group) pair is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deptrail.session import checkpoint_dir, shuffle_partitions


def number_within(df: DataFrame, keys: list[str], order: list[Column | str],
                  name: str = "seq") -> DataFrame:
    """Add `name`: 1, 2, ... in `order` within each group of `keys`.

    `order` must be a total order within a group (make it one by ending it
    with a unique column); with no keys the numbering is global.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = (df.repartitionByRange(shuffle_partitions(spark), *cols)
               .sortWithinPartitions(*cols)
               .checkpoint(eager=True))
    part = F.spark_partition_id()
    placed = ordered.select(
        "*", part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_pos"))
    pieces = placed.groupBy("_part", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_part", *keys, "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if not keys:
        # One row per partition: bounded by the partition count.
        pieces = F.broadcast(pieces)
    return (placed.join(pieces, ["_part", *keys])
            .withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .drop("_part", "_pos", "_first", "_before"))


def global_rank(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Number all rows 1, 2, ... in `order` (a total order), spread over all tasks."""
    return number_within(df, [], order, name).withColumn(name, F.col(name).cast("bigint"))


def beside_pieces(rows: DataFrame, pieces: DataFrame, by: list[str]) -> DataFrame:
    """Join rows that a window has dealt out and sorted by `by` to a table with one row per piece.

    Pieces grow in number with the input, so they go straight to the tasks that
    hold their rows, never as a broadcast through the driver's memory. The rows
    themselves stay where they are.
    """
    return rows.join(pieces.hint("merge"), by)


def dealt(df: DataFrame, parts: int | None, by: list[str]) -> DataFrame:
    """Rows dealt out by `by` into `parts` tasks; without it, Spark's own setting decides when they are."""
    return df.repartition(parts, *by) if parts else df


def number_in_buckets(df: DataFrame, keys: list[str], bucket: str, order: list[Column | str],
                      name: str = "seq") -> DataFrame:
    """Add `name`: 1, 2, ... in `order` within each group of `keys`.

    `bucket` must be a non-decreasing function of the order (all rows of
    bucket b sort before those of b + 1 within a group). Rows are numbered
    inside each (group, bucket) piece by a window, and each piece is offset
    by the sizes of the group's earlier pieces, taken from a table with one
    row per piece. A group with many buckets is therefore spread over many
    tasks, and when `df` is already partitioned by (keys, bucket) no row
    moves for the numbering.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_local", F.row_number().over(w))
    pieces = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(*keys, bucket,
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (beside_pieces(local, offsets, [*keys, bucket])
            .withColumn(name, (F.col("_local") + F.col("_before")).cast("int"))
            .drop("_local", "_before"))


def number_and_pair(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                    carry: list[str], first: list[str], name: str = "seq",
                    parts: int | None = None) -> DataFrame:
    """Number rows within groups and attach the previous row's `carry` columns.

    Like `number_in_buckets`, plus `prev_<c>` for each column in `carry` (NULL
    for the first row of a group) and `first_<c>` for each column in `first`
    (its value in the group's first row). Inside a (group, bucket) piece the
    previous row comes from `lag`; the first row of a piece takes the last row
    of the group's previous non-empty piece, which travels in the same small
    per-piece table as the offsets. No row is shuffled for the pairing.
    `parts` is the number of tasks that share the rows.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = dealt(df, parts, [*keys, bucket]).select(
        "*", F.row_number().over(w).alias("_local"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])
    pieces = df.groupBy(*keys, bucket).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*[F.col(c) for c in carry]), ordering).alias("_last"),
        F.min_by(F.struct(*[F.col(c) for c in first]), ordering).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    whole = by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = pieces.select(
        *keys, bucket,
        F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lag("_last").over(by_bucket).alias("_prev_last"),
        F.first("_first").over(whole).alias("_group_first"))
    joined = beside_pieces(local, offsets, [*keys, bucket])
    head = F.col("_local") == 1
    return joined.select(
        *df.columns,
        (F.col("_local") + F.col("_before")).cast("int").alias(name),
        *[F.when(head, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
          for c in carry],
        *[F.col("_group_first")[c].alias(f"first_{c}") for c in first])


def next_in_buckets(df: DataFrame, keys: list[str], bucket: str, order: list[str],
                    carry: list[str], parts: int | None = None) -> DataFrame:
    """Attach `next_<c>` for each column in `carry`: its value in the group's next row.

    `bucket` must be non-decreasing in `order` within a group. Inside a
    (group, bucket) piece the next row comes from `lead`; the last row of a
    piece takes the first row of the group's next non-empty piece, from a
    table with one row per piece. NULL for the group's last row. `parts` is the
    number of tasks that share the rows.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = dealt(df, parts, [*keys, bucket]).select(
        "*", F.lead(F.lit(True)).over(w).isNull().alias("_tail"),
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])
    pieces = df.groupBy(*keys, bucket).agg(
        F.min_by(F.struct(*[F.col(c) for c in carry]), ordering).alias("_first"))
    following = pieces.select(
        *keys, bucket,
        F.lead("_first").over(Window.partitionBy(*keys).orderBy(bucket)).alias("_next_first"))
    joined = beside_pieces(local, following, [*keys, bucket])
    return joined.select(
        *df.columns,
        *[F.when(F.col("_tail"), F.col("_next_first")[c]).otherwise(F.col(f"_lead_{c}"))
          .alias(f"next_{c}") for c in carry])
