"""Combine rows with the same key before a stateful operator shuffles them.

Streaming deduplication and joins have no map-side combine, so every row of a hot sale key in a
micro-batch would otherwise be shuffled individually to a single task.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def combine_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group each Arrow batch by ``key``, collecting the other columns into equal-length arrays."""
    value_fields = [field for field in df.schema if field.name not in key]
    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in value_fields
    ]
    schema = StructType([*(df.schema[name] for name in key), *array_fields])
    aggregations = [(field.name, "list") for field in value_fields]

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                list(key), use_threads=False
            )
            yield from groups.aggregate(aggregations).rename_columns(
                schema.names
            ).to_batches()

    return df.mapInArrow(combine_batches, schema)
