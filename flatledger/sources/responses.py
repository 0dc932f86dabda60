"""Classify logged sales API responses and parse them into raw sale records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from flatledger.functions.text import clean_text, strip_thousands, zero_pad
from flatledger.schemas import INT, RAW_COLUMNS, TEXT, make_schema
from flatledger.sources.xml_reader import ACCEPTED, ITEM_TAGS, read_answers

_STATUS_SCHEMA = make_schema(
    status=TEXT, result_code=TEXT, result_msg=TEXT, item_count=INT
)
_ITEMS_SCHEMA = make_schema(
    items=ArrayType(make_schema(**dict.fromkeys(ITEM_TAGS, TEXT)))
)


def is_accepted() -> Column:
    """Return whether a classified response is valid, including one for a month with no sales."""
    return col("status") == ACCEPTED


def explode_expected_pages(page_size: int) -> Column:
    """Generate rows for a response's ``page`` (``ahead`` 0) and, if full, the next (``ahead`` 1)."""
    page = col("page_no")
    next_page = when(col("item_count") >= page_size, try_add(page, lit(1)))
    return posexplode(array_compact(array(page, next_page))).alias("ahead", "page")


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, ``result_code``, ``result_msg`` and ``item_count``.

    ``status`` distinguishes transport, HTTP, XML and service errors from valid responses, so a
    failure is never mistaken for a month without sales. All other columns pass through.
    """
    schema = StructType([*responses_df.drop("body").schema, *_STATUS_SCHEMA])
    return responses_df.mapInArrow(partial(read_answers, unpack=False), schema)


def explode_response_items(responses_df: DataFrame) -> DataFrame:
    """Classify responses and explode them to one row per item, or a single row if there are none.

    ``item_no`` is 1-based in document order. Values are unmodified, and null for a missing tag.
    ``lawd_cd`` is always the requested district, regardless of the item's own value.
    """
    classified_schema = StructType([*responses_df.drop("body").schema, *_STATUS_SCHEMA])
    return (
        responses_df.mapInArrow(
            partial(read_answers, unpack=True),
            StructType([*classified_schema, *_ITEMS_SCHEMA]),
        )
        .select(
            *classified_schema.names, posexplode_outer("items").alias("index", "item")
        )
        .select(*classified_schema.names, (col("index") + 1).alias("item_no"), "item.*")
    )


def unpack_responses(responses_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_response_items` and clean the item fields.

    Values are trimmed and never null, prices have no commas, and months and days are zero-padded.
    Materialize the result so that :func:`extract_raw_records` and :func:`get_rejected_responses`
    share a single parse.
    """
    cleaned_cols = {name: clean_text(name) for name in ITEM_TAGS}
    cleaned_cols["price"] = strip_thousands(cleaned_cols["price"])
    cleaned_cols["deal_month"] = zero_pad(cleaned_cols["deal_month"])
    cleaned_cols["deal_day"] = zero_pad(cleaned_cols["deal_day"])
    return explode_response_items(responses_df).withColumns(cleaned_cols)


def extract_raw_records(unpacked_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the raw sale records, with any ``passthrough_cols`` as the leading columns."""
    items_df = unpacked_df.where(isnotnull("item_no"))
    return items_df.select(*passthrough_cols, "response_id", "item_no", *RAW_COLUMNS)


def get_classified_calls(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per response, matching the output of :func:`classify_responses`."""
    first_rows_df = unpacked_df.where(isnull("item_no") | (col("item_no") == 1))
    return first_rows_df.drop("item_no", *ITEM_TAGS)


def get_rejected_responses(unpacked_df: DataFrame) -> DataFrame:
    """Return the responses that were classified as errors."""
    return get_classified_calls(unpacked_df).where(~is_accepted()).drop("item_count")
