"""Tests for versioned tables, scratch storage and JSON staging."""

import json
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from flatledger.runtime import run_concurrently
from flatledger.schemas import LONG, RAW_COLUMNS, TEXT, make_schema
from flatledger.sources import tables
from flatledger.sources.filesystem import glob
from flatledger.sources.scratch import materialize, scratch_root, scratch_scope
from flatledger.sources.staging import (
    ROW_ORDER,
    extract_payload_records,
    stage_batch,
    get_malformed_payloads,
)
from flatledger.sources.tables import ConcurrentWriteError, Table, find_superseded_paths
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_input_df,
    make_raw_record,
    collect_tuples,
)

NOTES_SCHEMA = make_schema(id=LONG, note=TEXT)


def make_notes_df(spark, count, note):
    return spark.range(count).withColumns({"note": lit(note), "part": col("id")})


def superseded(table):
    return [folder.split(f"{table.path}/")[1] for folder in table.superseded_folders()]


def test_finds_superseded_paths_for_partitioned_and_unpartitioned_tables(
    spark, tmp_path
):
    unpartitioned = Table(spark, f"{tmp_path}/a/b/c", NOTES_SCHEMA)
    partitioned = Table(spark, f"{tmp_path}/d", NOTES_SCHEMA, partition="part")
    for table in (unpartitioned, partitioned):
        table.write(make_notes_df(spark, 2, "old"))
        table.write(make_notes_df(spark, 1, "new"))
    actual = [
        folder.split(f"{tmp_path}/")[1]
        for folder in find_superseded_paths(spark, str(tmp_path))
    ]
    assert actual == [
        "a/b/c/version=00000001",
        "a/b/c.log/00000001.json",
        "d/version=00000001/part=0",
        "d.log/00000001.json",
    ]


def test_write_overwrites_only_its_partitions_with_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA, partition="part")
    assert (
        not table.exists()
        and table.read().columns == NOTES_SCHEMA.names
        and table.read().isEmpty()
    )
    table.write(make_notes_df(spark, 2, "old"))
    snapshot_df = table.read()
    table.write(make_notes_df(spark, 1, "new"))
    assert sorted(collect_tuples(table.read(), "id", "note")) == [
        (0, "new"),
        (1, "old"),
    ]
    assert collect_tuples(table.read([1, 9]), "id") == [(1,)]
    assert collect_tuples(snapshot_df, "note") == [("old",), ("old",)]
    assert superseded(table) == ["version=00000001/part=0"]
    table.write(make_notes_df(spark, 2, "newest"))
    assert superseded(table) == ["version=00000001", "version=00000002"]


def test_appends_respect_max_folders_per_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)
    table = Table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, partition="part")
    table.write(make_notes_df(spark, 3, "first"))
    for number in range(4):
        table.write(make_notes_df(spark, 1, f"added {number}"), replacing=[2])
    expected = [
        *((0, f"added {number}") for number in range(4)),
        (0, "first"),
        (1, "first"),
    ]
    assert sorted(collect_tuples(table.read(), "id", "note")) == expected
    assert (
        sorted(collect_tuples(spark.sql(table.following_query()), "id", "note"))
        == expected
    )
    assert sum(folder.endswith("part=0") for folder in table.current_folders()) == 3


def test_sections_are_rewritten_individually_until_max_moved_sections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)
    monkeypatch.setattr(tables, "MAX_MOVED_SECTIONS", 3)
    table = Table(
        spark, str(tmp_path / "notes"), NOTES_SCHEMA, partition="part", section="note"
    )
    expected = dict.fromkeys(["a", "b/c", "", "d", "e"], 0)
    table.write(
        spark.createDataFrame(
            [(0, note, 7) for note in expected], ["id", "note", "part"]
        )
    )
    for note in ["a", "b/c", "a", "", "a", "d"]:
        assert "version=00000001" not in superseded(table)
        parts = table.parts_to_rewrite([(7, note)])
        increment = (col("note") == note).cast("int")
        updated_df = table.read(parts).withColumns(
            {"id": col("id") + increment, "part": lit(7)}
        )
        table.write(updated_df, parts)
        expected[note] += 1
        for current_df in (table.read(), spark.sql(table.following_query())):
            assert sorted(collect_tuples(current_df, "note", "id")) == sorted(
                expected.items()
            )
    assert parts == {7} and len(superseded(table)) == 6


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.write(make_notes_df(spark, 2, "old"))
    failing_df = make_notes_df(
        spark, 9, when(col("id") < 8, "new").otherwise(raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        table.write(failing_df)
    assert collect_tuples(table.read(), "note") == [("old",), ("old",)]
    table.replace_rows(make_notes_df(spark, 1, "new"), ["id"])
    assert sorted(collect_tuples(table.read(), "id", "note")) == [
        (0, "new"),
        (1, "old"),
    ]


def test_conflicting_update_raises_concurrent_write_error(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    with pytest.raises(ConcurrentWriteError), table.updating():
        stale_df = table.read()
        table.write(make_notes_df(spark, 1, "other"))
        table.write(stale_df)


def make_fake_session(master, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={"spark.checkpoint.dir": folder}, sparkContext=context)


def test_scratch_root_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert (
        scratch_root(make_fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch_root(make_fake_session(master, None))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(scratch_root(spark) in file for file in files)


def test_scratch_scope_deletes_temp_files_but_preserves_retained_data(spark):
    with scratch_scope() as retain:
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        retained_df = retain(temp_df, "kept")
        temp_file = temp_df.inputFiles()[0]
        assert glob(spark, temp_file)
    assert not glob(spark, temp_file) and retained_df.count() == 3


def test_restaging_overwrites_batch_and_preserves_schema_when_empty(spark, tmp_path):
    records = [
        make_raw_record(
            2**63 - 1, lawd_cd="03110", area="84.90000", price="NaN", dong=None
        )
    ]
    batch_df = make_input_df(spark, "raw_trades", records).select(
        "src_seq", *RAW_COLUMNS
    )
    stage_batch(batch_df.withColumn("price", lit("1")), str(tmp_path))
    assert_same_rows(stage_batch(batch_df, str(tmp_path)), batch_df)
    empty_df = stage_batch(batch_df.limit(0), str(tmp_path))
    assert empty_df.isEmpty() and empty_df.dtypes == batch_df.dtypes


def make_staged_batches_df(spark, *payloads):
    batches = [
        {"stage_id": n, "staged_at": LOADED_AT, "payload": p}
        for n, p in enumerate(payloads)
    ]
    return make_input_df(spark, "staged_batches", batches)


def test_payloads_must_be_column_oriented_json_with_string_values(spark):
    # Synthetic payloads, deliberately malformed.
    malformed_df = make_staged_batches_df(
        spark,
        None,
        "",
        "null",
        '[{"price":{"0":"1"}}]',
        '{"price":{"0":1}}',
        '{"price":["1"]}',
        '{"price":null}',
        '{"price":{"first":"1"}}',
        '{"price":{"0":"1"}} {}',
        '{"price":{"0":"\\q"}}',
        "{'price':{'0':'1'}}",
    )
    assert_same_rows(get_malformed_payloads(malformed_df), malformed_df)
    assert extract_payload_records(malformed_df).isEmpty()
    assert get_malformed_payloads(
        make_staged_batches_df(spark, "{}", ' { "price" : { } } ')
    ).isEmpty()


def test_cells_are_aligned_by_row_number_in_large_payload(spark):
    document = {
        "floor": {str(n): str(n) for n in reversed(range(0, 30_000, 2))},
        "price": {str(n): f'0{n}"' for n in range(30_000)},
    }
    records_df = extract_payload_records(
        make_staged_batches_df(spark, json.dumps(document))
    )
    actual = collect_tuples(records_df.orderBy(*ROW_ORDER), "row_no", "price", "floor")
    assert actual == [
        (str(n), f'0{n}"', None if n % 2 else str(n)) for n in range(30_000)
    ]


def test_duplicate_row_number_does_not_shift_subsequent_cells(spark):
    payload = '{"price":{"0":"5","0":"5","1":"6"},"floor":{"0":"1","1":"2"}}'
    actual = collect_tuples(
        extract_payload_records(make_staged_batches_df(spark, payload)),
        "price",
        "floor",
    )
    assert actual == [("5", "1"), ("6", "2")]


def test_row_numbers_may_be_escaped_or_arbitrarily_long(spark):
    payload = f'{{"price":{{"{10**40}":"4","\\u00310":"3","009":"2","0":"1"}}}}'
    records_df = extract_payload_records(
        make_staged_batches_df(spark, payload)
    ).orderBy(*ROW_ORDER)
    assert collect_tuples(records_df, "price") == [("1",), ("2",), ("3",), ("4",)]
