"""Build document keys and pass input columns through operators without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# ``doc`` is the id, and ``variant`` is a hash that distinguishes different texts with the same id.
DOCUMENT_KEY = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def nulls_last_id(col_name: str) -> Column:
    """Cast an id to long, replacing null with a sentinel that sorts last."""
    return coalesce(col(col_name).cast("long"), lit(NULL_ID_SENTINEL))


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 as U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty(col_name))


def _key_columns() -> list[Column]:
    return [
        nulls_last_id("doc_id").alias("doc"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the document key, text and any extra columns."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"), *extra_cols)


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and a ``row`` struct containing all input columns."""
    return docs.select(*_key_columns(), struct("*").alias("row"))


def unpack_rows(df: DataFrame, results: Column) -> DataFrame:
    """Flatten the ``row`` struct, appending or overwriting columns with the ``results`` fields."""
    packed_df = df.select("row", results.alias("results"))
    row = col("row")
    for name in packed_df.schema["results"].dataType.names:
        row = row.withField(name, col("results")[name])
    return packed_df.select(row.alias("row")).select("row.*")


def with_result_columns(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of ``results`` as columns, overwriting any with the same name."""
    return unpack_rows(
        docs.select(struct("*").alias("row"), results.alias("new")), col("new")
    )
