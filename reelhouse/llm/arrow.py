"""Running Python over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handled at once by the Python side of an operator. Spark's own batches
# hold up to 10,000 rows; long documents make smaller steps worthwhile.
STEP_ROWS = 1_000


def steps(batches: Iterator[pa.RecordBatch], rows: int = STEP_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str | StructType, rows: int = STEP_ROWS
) -> DataFrame:
    """Replace each batch of rows by the columns that ``function`` returns for it.

    ``function`` returns one sequence (list, numpy or Arrow array) per column
    of ``schema``, all of the same length.
    """
    spark_schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, rows):
            columns = function(batch)
            arrays = [
                c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)
