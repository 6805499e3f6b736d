"""Split a time axis into buckets of roughly equal row counts.

Used to spread one large group (a repository with a huge history) over many
tasks while keeping its rows in order: a row's bucket is a non-decreasing
function of its time, so all rows of bucket b come before those of b + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_splits(df: DataFrame, col: str, buckets: int, rel_err: float = 0.001) -> list[int]:
    """Distinct approximate quantiles of `col` cutting it into `buckets` parts.

    Runs one pass over a single numeric column; the result has at most
    buckets - 1 values, so it is bounded by the parameter, not the data.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    values = df.select(F.col(col).cast("double").alias(col)).na.drop().approxQuantile(
        col, probs, rel_err)
    return sorted({int(v) for v in values})


def bucket_of(value: Column, splits: list[int]) -> Column:
    """Index of the bucket holding `value`: the number of splits <= value.

    Built as a balanced tree of comparisons, log2(len(splits)) deep, so it
    stays a plain code-generated expression. NULL values fall in bucket 0.
    """
    def tree(lo: int, hi: int) -> Column:
        # Buckets lo..hi; splits[lo..hi-1] separate them.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(splits[mid - 1]), tree(mid, hi)).otherwise(tree(lo, mid - 1))

    return F.coalesce(tree(0, len(splits)), F.lit(0))
