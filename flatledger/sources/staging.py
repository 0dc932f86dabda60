"""JSON staging between the extract and load stages.

Batches are staged as JSON Lines. Schedulers that pass a whole batch as one column-oriented JSON
document, ``{"price": {"0": "41000", "1": "9500"}, ...}``, are supported on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from flatledger.schemas import LOADER_COLUMNS
from flatledger.sources.tables import Table

# Sort key that orders a payload's records numerically by row number, for any number of digits.
ROW_ORDER = ("row_digits", "row_no")


def get_staging_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return the JSON staging table at ``path``. ``schema`` stops ``'01'`` being read as 1."""
    return Table(spark, path, schema, file_format="json")


def stage_batch(batch: DataFrame, path: str) -> DataFrame:
    """Stage a batch, replacing any previous one, and return it as the next stage will read it."""
    staging_table = get_staging_table(batch.sparkSession, path, batch.schema)
    staging_table.write(batch)
    return staging_table.read()


def _json_object_pattern(key: str, value: str) -> str:
    member = rf"\s*+{key}\s*+:\s*+{value}\s*+"
    return rf"\{{(?:{member}(?:,{member})*+|\s*+)\}}"


# ``from_json`` validates syntax, but would coerce any value to a string and ignore trailing input.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_ROW_NUMBER_PATTERN = r'"(?:\d|\\u003\d)++"'
_CELLS_PATTERN = _json_object_pattern(
    _ROW_NUMBER_PATTERN, rf"(?:{_STRING_PATTERN}|null)"
)
_COLUMNAR_JSON_PATTERN = (
    rf"\A\s*+{_json_object_pattern(_STRING_PATTERN, _CELLS_PATTERN)}\s*+\z"
)


def parse_payloads(staged: DataFrame) -> DataFrame:
    """Add ``cells``, a map of column to row number to value; null if ``payload`` is malformed."""
    payload = when(col("payload").rlike(_COLUMNAR_JSON_PATTERN), col("payload"))
    return staged.withColumn(
        "cells", from_json(payload, "map<string, map<string, string>>")
    )


def get_malformed_payloads(staged: DataFrame) -> DataFrame:
    """Return rows whose payload is null, truncated or not column-oriented JSON of strings."""
    return parse_payloads(staged).where(col("cells").isNull()).drop("cells")


def _sorted_entries(cells: Column, row_numbers: Column) -> Column:
    """Return a column's entries aligned to the sorted ``row_numbers``, with null for missing cells.

    Sorting avoids a linear map lookup per cell, which is slow for large documents.
    """
    missing_entries = transform(
        array_except(row_numbers, map_keys(cells)),
        lambda row_no: struct(
            row_no.alias("key"), lit(None).cast("string").alias("value")
        ),
    )
    return sort_array(concat(map_entries(cells), missing_entries))


def _extract_cell_values(entries: Column, row_numbers: Column) -> Column:
    """Return the values of sorted entries, deduplicated by row number."""

    def is_last_for_key(entry: Column, index: Column) -> Column:
        return ~entry["key"].eqNullSafe(get(entries, index + 1)["key"])

    has_duplicates = size(entries) > size(row_numbers)
    deduplicated = when(has_duplicates, F.filter(entries, is_last_for_key)).otherwise(
        entries
    )
    return coalesce(deduplicated["value"], array())


def extract_payload_records(staged: DataFrame) -> DataFrame:
    """Return one raw record per ``row_no`` found in any column of a valid payload.

    ``row_no`` remains a string, with leading zeros stripped. Missing columns and cells are null
    and unknown columns are dropped. No shuffle is required.
    """
    cells = col("cells")
    row_no_col = col("row_no")
    row_numbers = array_distinct(flatten(transform(map_values(cells), map_keys)))
    known_columns = transform(
        lit(list(LOADER_COLUMNS)), lambda name: try_element_at(cells, name)
    )
    entries = transform(
        known_columns, lambda column: _sorted_entries(column, row_no_col)
    )
    fields = [
        col("texts")[index].alias(name) for index, name in enumerate(LOADER_COLUMNS)
    ]
    return (
        parse_payloads(staged)
        .withColumn("row_no", sort_array(row_numbers))
        .withColumn(
            "texts",
            transform(entries, lambda column: _extract_cell_values(column, row_no_col)),
        )
        .select(*staged.drop("payload").columns, inline(arrays_zip("row_no", *fields)))
        .withColumn("row_no", regexp_replace(row_no_col, r"^0+(?=\d)", ""))
        .withColumn("row_digits", length(row_no_col))
    )
