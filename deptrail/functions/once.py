"""Evaluate expensive per-row expressions exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns` to `df`, computed once per row.

    Catalyst substitutes an aliased expression into every later filter and
    projection that reads it, so a JSON parser whose result is read in five
    places would run five times, and a filter on a parsed status would be
    pushed below the parse and run it again. A one-element `inline()` is a
    generator: filters on its output cannot move below it and projections do
    not merge across it, so each expression here is evaluated once.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
