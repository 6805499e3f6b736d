"""Row-by-row Python steps over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 512


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]],
             schema: str | StructType) -> DataFrame:
    """Apply `function` to the rows of each partition, as plain tuples, without a shuffle.

    Values keep their exact type (a null in an integer column does not turn
    the others into floats), and at most one batch is held at a time.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def batches(inputs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in inputs for at in range(0, batch.num_rows, BATCH_ROWS)
                for row in zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns)))
        made = iter(function(rows))
        while part := list(islice(made, BATCH_ROWS)):
            columns = [pa.array(c, field.type) for c, field in zip(zip(*part), arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(batches, schema)
