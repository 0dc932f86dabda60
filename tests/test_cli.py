"""End-to-end tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from flatledger.cli import SERVICE_KEY_ENV_VAR, main
from flatledger.plans.sql import MONTHLY_SUMMARY_SQL
from tests.support import (
    LOADED_AT,
    make_arrow_table,
    assert_same_rows,
    make_item_xml,
    make_raw_record,
    make_response,
    run_sql,
    make_stored_sale,
    collect_tuples,
    write_table,
)


def test_all_load_commands_write_to_same_warehouse(
    warehouse, tmp_path, capsys, monkeypatch
):
    def run_cli(command, *args):
        main([command, warehouse.root, *args])
        return capsys.readouterr().out

    responses = [
        make_response(1, [make_item_xml(aptNm="backfilled")]),
        make_response(2, [make_item_xml(aptNm="refreshed")], deal_ymd="202603"),
    ]
    archive_path = write_table(tmp_path, "api_responses", responses)
    (tmp_path / "landing").mkdir()
    write_table(
        tmp_path / "landing",
        "api_responses",
        [make_response(3, [make_item_xml(aptNm="streamed")])],
    )
    payload = '{"apt_name":{"0":"staged"},"deal_year":{"0":"2026"},'
    payload += '"deal_month":{"0":"1"},"deal_day":{"0":"2"}}'
    staged_batches = [{"stage_id": 1, "staged_at": LOADED_AT, "payload": payload}]

    run_cli(
        "bootstrap",
        "--history",
        write_table(tmp_path, "apt_trade", [make_stored_sale(apt_name="old")]),
    )
    assert "종로구" in run_cli(
        "backfill", "--archive", archive_path, "--start", "202601", "--end", "202601"
    )
    run_cli("refresh", "--archive", archive_path, "--at", "2026-03-31T06:00")
    run_cli("resume", "--archive", archive_path, "--responses", archive_path)
    raw_trades_path = write_table(
        tmp_path, "raw_trades", [make_raw_record(apt_name="loaded", price="990000")]
    )
    assert "added_trades" in run_cli("load", raw_trades_path, "--refresh-summary")
    run_cli("load-staged", write_table(tmp_path, "staged_batches", staged_batches))
    run_cli("ingest", str(tmp_path / "landing"))

    names = sorted(name for (name,) in collect_tuples(warehouse.sales(), "apt_name"))
    assert names == ["backfilled", "loaded", "old", "refreshed", "staged", "streamed"]
    assert "loaded" in run_cli(
        "dashboard", "--regions", "종로구", "--database", "board"
    )
    assert collect_tuples(
        warehouse.spark.table("board.dashboard_cards"), "top_apt_name"
    ) == [("loaded",)]
    assert "99.0" in run_cli(
        "sql", "SELECT price_eok FROM v_top_ranked_apts WHERE rank_in_sgg = 1"
    )
    assert "apt_trade/version" not in run_cli("superseded")
    monkeypatch.setattr("flatledger.sources.tables.MAX_MOVED_SECTIONS", 0)
    updated_record = make_raw_record(apt_name="backfilled", req_gbn="")
    run_cli("load", write_table(tmp_path, "raw_trades", [updated_record]))
    superseded_output = run_cli("superseded")
    assert "apt_trade/version=00000002" in superseded_output
    assert "apt_trade/version=00000001" not in superseded_output
    assert "reports/monthly_summary/version=00000001" in superseded_output

    main(["query", "complex_top_sale", warehouse.root])
    assert "streamed" in capsys.readouterr().out


def test_profiles_fetch_and_builds_market_mart(
    warehouse, awkward_dir, tmp_path, capsys
):
    archive_path = write_table(
        tmp_path, "api_responses", [make_response(1, [make_item_xml()] * 77)]
    )
    main(
        [
            "profile",
            warehouse.root,
            "--archive",
            archive_path,
            "--start",
            "202601",
            "--end",
            "202601",
        ]
    )
    assert "|77 " in capsys.readouterr().out and not warehouse.sales_table.exists()
    main(
        [
            "market",
            warehouse.root,
            awkward_dir,
            "--history",
            f"{awkward_dir}/apt_trade.parquet",
        ]
    )
    assert "median_appraisal_ratio" in capsys.readouterr().out


def test_stream_resumes_from_checkpoint(spark, tmp_path, capsys):
    landing_dir = tmp_path / "api_responses.parquet"
    landing_dir.mkdir()
    for batch_number in (1, 2):
        responses = make_arrow_table(
            "api_responses", [make_response(batch_number, [make_item_xml()] * 111)]
        )
        pq.write_table(responses, landing_dir / f"{batch_number}.parquet")
        main(["stream", "fetch_health", str(tmp_path), str(tmp_path / "health")])
        assert f"|{111 * batch_number} " in capsys.readouterr().out


def test_named_query_writes_parquet_output(spark, small_dir, tmp_path):
    main(["query", "monthly_summary", small_dir, "--output", str(tmp_path / "result")])
    assert_same_rows(
        pq.read_table(tmp_path / "result"), run_sql(small_dir, MONTHLY_SUMMARY_SQL)
    )


def test_api_call_requires_service_key(warehouse, monkeypatch):
    monkeypatch.delenv(SERVICE_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=SERVICE_KEY_ENV_VAR):
        main(["resume", warehouse.root, "--service-url", "https://sales.example/api"])


def test_publish_fails_when_warehouse_has_no_sales_table(warehouse):
    with pytest.raises(SystemExit, match="no sales table"):
        main(["publish", warehouse.root])
