"""Property-based tests comparing batch upserts with a row-by-row reference load."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.operators.merge import (
    deduplicate_deliveries,
    with_arrival_flags,
    merge_sales,
)
from flatledger.schemas import SALES_SCHEMA
from tests.by_hand import ReferenceSalesTable
from tests.support import assert_same_rows, make_input_df, make_raw_record

RECORD_STRATEGY = st.fixed_dictionaries(
    {
        "area": st.sampled_from(["84.9", "84.900", "0", "-0", "N/A"]),
        "floor": st.sampled_from(["1", "1.5", "99999999999"]),
        "dong": st.sampled_from([None, "가동", "나동"]),
        "req_gbn": st.sampled_from([None, "", "중개거래", "직거래"]),
    }
)


@pytest.mark.parametrize("in_any_order", [False, True])
@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    deliveries=st.lists(RECORD_STRATEGY, min_size=12, max_size=30),
    cut=st.integers(0, 12),
)
def test_batched_and_replayed_upserts_match_row_by_row_load(
    spark, in_any_order, deliveries, cut
):
    feed = [
        make_raw_record(src_seq, **values) for src_seq, values in enumerate(deliveries)
    ]
    expected = ReferenceSalesTable()
    for record in feed:
        expected.load(record, record["load_ts"])

    older_df, newer_df = (
        deduplicate_deliveries(make_input_df(spark, "raw_trades", records))
        for records in (feed[:cut], feed[cut:])
    )
    out_of_order_df = with_arrival_flags(older_df, marks=newer_df, stored=newer_df)
    stored_df, batch_df = (
        (newer_df, out_of_order_df) if in_any_order else (older_df, newer_df)
    )
    replayed_df = merge_sales(
        merge_sales(stored_df.select(SALES_SCHEMA.names), batch_df), batch_df
    )
    assert_same_rows(replayed_df.select(SALES_SCHEMA.names), expected.values())
