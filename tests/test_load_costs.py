"""Tests that loads keep shuffle volume low and that the optimizations do not change results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, sha2, when

from flatledger.operators import layout, sieve
from flatledger.operators.sieve import KeySieve
from flatledger.plans.warehouse import Warehouse
from flatledger.schemas import RAW_COLUMNS
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_raw_record,
    settings,
    make_stored_sale,
    collect_tuples,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_sales(spark, count):
    """Generate synthetic sales for one month across 40 districts, each with a unique price."""
    overrides = {
        "lawd_cd": (col("id") % 40).cast("string"),
        "apt_name": sha2(col("id").cast("string"), 256),
        "price": col("id").cast("int"),
        "created_at": lit(date(2025, 2, 1)).cast("timestamp_ntz"),
    }
    columns = {
        name: lit(value) for name, value in make_stored_sale().items()
    } | overrides
    return spark.range(count).withColumns(columns).drop("id")


def as_direct_deals(sales_df):
    string_columns = (col(name).cast("string") for name in RAW_COLUMNS)
    metadata_columns = col("price").alias("src_seq"), col("created_at").alias("load_ts")
    return sales_df.select(*metadata_columns, *string_columns).withColumn(
        "req_gbn", lit("직거래")
    )


def measure_shuffle_bytes(spark, action):
    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        action()
    return get_total_shuffle_bytes() - bytes_before


def test_upsert_across_all_districts_avoids_full_table_shuffle(spark, tmp_path):
    history_df = generate_sales(spark, 20_000)
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    is_updated = col("price") % 101 == 0
    full_shuffle_bytes = measure_shuffle_bytes(spark, history_df.repartition(8).toArrow)
    warehouse.create_sales_table()
    raw_df = as_direct_deals(history_df.where(is_updated))
    assert (
        measure_shuffle_bytes(spark, lambda: warehouse.upsert(raw_df))
        < full_shuffle_bytes / 3
    )
    deal_type = when(is_updated, "직거래").otherwise(col("req_gbn"))
    assert_same_rows(warehouse.sales(), history_df.withColumn("req_gbn", deal_type))


def test_history_validation_has_low_shuffle_overhead(spark, tmp_path):
    history_df = generate_sales(spark, 20_000)
    full_shuffle_bytes = measure_shuffle_bytes(spark, history_df.repartition(8).toArrow)
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    assert (
        measure_shuffle_bytes(spark, warehouse.create_sales_table)
        < full_shuffle_bytes * 1.4
    )


def test_key_hash_collisions_do_not_fail_history_validation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatledger.plans.warehouse.key_hash", lambda: lit(7))
    history_df = make_input_df(
        spark, "apt_trade", [make_stored_sale(floor=1), make_stored_sale(floor=2)]
    )
    warehouse = Warehouse(spark, str(tmp_path), history_df)
    warehouse.create_sales_table()
    assert_same_rows(warehouse.sales_table.read(), history_df)
    assert not (tmp_path / "quarantine").exists()


@pytest.mark.parametrize("keys", [0, 1, 2000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    sales_df = generate_sales(spark, 10_000)
    split_dfs = KeySieve.of(sales_df.where(col("price") < keys), 2000).split(sales_df)
    matched, unmatched = (
        [price for (price,) in collect_tuples(df, "price")] for df in split_dfs
    )
    assert sorted(matched + unmatched) == list(range(10_000))
    assert min(unmatched) >= keys and len(matched) < keys + 500


def test_upsert_is_correct_with_saturated_bloom_filter_and_many_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    monkeypatch.setattr(layout, "MAX_ROWS_PER_SLOT", 300)
    sales_df = generate_sales(spark, 6000)
    in_batch = col("price") % 3 == 0
    in_history = col("price") < 5000
    warehouse = Warehouse(spark, str(tmp_path), sales_df.where(in_history))
    warehouse.create_sales_table()
    warehouse.upsert(as_direct_deals(sales_df.where(in_batch)))
    deal_type = when(in_batch, "직거래").otherwise(col("req_gbn"))
    assert_same_rows(
        warehouse.sales(),
        sales_df.where(in_history | in_batch).withColumn("req_gbn", deal_type),
    )


def test_upsert_matches_negative_zero_area_to_stored_zero(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_input_df(spark, "apt_trade", [make_stored_sale(area=0.0)]),
    )
    warehouse.create_sales_table()
    updated_record = make_raw_record(day="2025-01-05", area="-0", req_gbn="직거래")
    warehouse.upsert(make_input_df(spark, "raw_trades", [updated_record]))
    assert collect_tuples(warehouse.sales(), "req_gbn") == [("직거래",)]


def test_upsert_supports_scratch_path_with_space(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "flatledger.sources.scratch.scratch_root", lambda _: f"{tmp_path}/a b"
    )
    warehouse = Warehouse(
        spark, str(tmp_path), make_input_df(spark, "apt_trade", [make_stored_sale()])
    )
    warehouse.create_sales_table()
    warehouse.upsert(make_input_df(spark, "raw_trades", [make_raw_record()]))
    assert sorted(collect_tuples(warehouse.sales(), "deal_year")) == [(2025,), (2026,)]
