"""Command-line interface with one subcommand per job."""

import argparse
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flatledger.catalog import discover_queries
from flatledger.functions.housing import DISTRICT_NAMES
from flatledger.market.mart import build_market_mart
from flatledger.operators.marts import sort_summary
from flatledger.operators.profiling import summarise_stored_months
from flatledger.operators.requests import LOOKBACK_DAYS
from flatledger.plans import extract, load, publish, runs, views
from flatledger.plans.summary import refresh_summary
from flatledger.plans.warehouse import Warehouse
from flatledger.schemas import (
    DETAIL_FEED_SCHEMA,
    FETCH_RUNS_SCHEMA,
    REGION_CHOICES_SCHEMA,
    RESPONSES_SCHEMA,
    SALES_SCHEMA,
    STAGED_BATCHES_SCHEMA,
)
from flatledger.sources.inputs import read_inputs, repartition_for_parsing, stream_files
from flatledger.sources.paging import Endpoint, ScanPolicy
from flatledger.sources.scratch import scratch_scope
from flatledger.sources.tables import find_superseded_paths
from flatledger.streaming.ingest import ingest_responses
from flatledger.streaming.jobs import STREAMING_JOBS

SERVICE_KEY_ENV_VAR = "FLATLEDGER_SERVICE_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flatledger").setLevel(logging.INFO)
    with scratch_scope():
        args.job(SparkSession.builder.appName("flatledger").getOrCreate(), args)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    history = (
        spark.read.schema(SALES_SCHEMA).parquet(args.history) if args.history else None
    )
    return Warehouse(spark, args.warehouse, history, args.database)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse for a command that loads no data, failing fast on a mistyped path."""
    warehouse = _open_warehouse(spark, args)
    if not (args.history or warehouse.sales_table.exists()):
        raise SystemExit(f"There is no sales table in {args.warehouse}.")
    warehouse.create_sales_table()
    return warehouse


def _generate_run_name(args: Namespace) -> str:
    return f"{args.command}-{datetime.now():%Y%m%d%H%M%S}"


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return repartition_for_parsing(
        spark.read.schema(RESPONSES_SCHEMA).parquet(path), "response_id"
    )


def _build_fetcher(spark: SparkSession, args: Namespace) -> extract.Fetcher:
    if args.archive:
        return extract.make_archive_fetcher(_read_responses(spark, args.archive))
    if not (args.service_url and os.environ.get(SERVICE_KEY_ENV_VAR)):
        raise SystemExit(
            f"Give --archive, or --service-url with a key in {SERVICE_KEY_ENV_VAR}."
        )
    endpoint = Endpoint(args.service_url, os.environ[SERVICE_KEY_ENV_VAR], args.timeout)
    policy = ScanPolicy(
        max_attempts=args.max_attempts,
        pause=args.pause,
        wait_after_bad_status=args.wait_after_bad_status,
        wait_after_no_answer=args.wait_after_no_answer,
    )
    log_path = _open_warehouse(spark, args).response_log
    return extract.make_service_fetcher(endpoint, log_path, policy, args.connections)


def _show(args: Namespace, tables: Mapping[str, DataFrame]) -> None:
    for title, df in tables.items():
        print(title)
        df.show(args.show, truncate=False)


def _show_reports(args: Namespace, reports: Mapping[str, DataFrame]) -> None:
    summary = sort_summary(reports["monthly_summary"])
    top_sales = reports["top_per_region"].orderBy("sgg_nm", "rank_in_sgg")
    _show(args, {"Monthly summary": summary, "Highest prices per district": top_sales})


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the sales table from historical data if it does not exist."""
    warehouse = _open_warehouse(spark, args)
    warehouse.create_sales_table()
    _show(
        args,
        {
            "Stored": summarise_stored_months(warehouse.sales()).orderBy(
                "deal_year", "deal_month"
            )
        },
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Extract and load a range of months, then publish and report."""
    warehouse = _open_warehouse(spark, args)
    fetcher = _build_fetcher(spark, args)
    _show_reports(
        args, runs.backfill(warehouse, fetcher, args.districts, args.start, args.end)
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Fetch a range of months and profile the data without loading it."""
    warehouse = _open_warehouse(spark, args)
    fetcher = _build_fetcher(spark, args)
    profiles = runs.profile_backfill(
        warehouse, fetcher, args.districts, args.start, args.end
    )
    district_profile = profiles["fetch_profile"].orderBy("position")
    _show(args, {"Columns": profiles["batch_profile"], "Districts": district_profile})


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refetch and load recent months, end to end or one stage at a time."""
    refresh = runs.Refresh.at(
        _open_warehouse(spark, args), args.at, args.districts, args.lookback_days
    )
    if args.stage in (None, "extract"):
        refresh.extract(_build_fetcher(spark, args))
    if args.stage in (None, "load"):
        refresh.load()
    if args.stage in (None, "publish"):
        publish.publish_and_report(refresh.warehouse)


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Resume interrupted or failed runs, fetching only their pending requests."""
    warehouse = _open_warehouse(spark, args)
    fetcher = _build_fetcher(spark, args)
    runs_to_resume = (
        spark.read.schema(FETCH_RUNS_SCHEMA).parquet(args.runs) if args.runs else None
    )
    responses = (
        _read_responses(spark, args.responses)
        if args.responses
        else warehouse.logged_responses()
    )
    runs.resume(warehouse, _generate_run_name(args), fetcher, responses, runs_to_resume)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw Parquet records from either feed into the sales table."""
    warehouse = _open_warehouse(spark, args)
    raw = repartition_for_parsing(
        spark.read.schema(DETAIL_FEED_SCHEMA).parquet(args.records), "src_seq"
    )
    if args.whole_batches:
        _show(
            args,
            {
                "Batches": load.load_whole_batches(
                    warehouse, _generate_run_name(args), raw
                )
            },
        )
        return
    if args.refresh_summary:
        _show(
            args,
            {"Changed in the summary": sort_summary(refresh_summary(warehouse, raw))},
        )
    load.load_records(warehouse, _generate_run_name(args), raw)


def _load_staged(spark: SparkSession, args: Namespace) -> None:
    """Upsert batches staged as column-oriented JSON into the sales table."""
    staged = repartition_for_parsing(
        spark.read.schema(STAGED_BATCHES_SCHEMA).parquet(args.batches), "stage_id"
    )
    load.load_payloads(_open_warehouse(spark, args), _generate_run_name(args), staged)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest response log files as they arrive, resuming from the last checkpoint."""
    responses = stream_files(spark, args.responses, RESPONSES_SCHEMA)
    ingest_responses(responses, _open_warehouse(spark, args), args.interval).finish()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from the last checkpoint."""
    running_job = STREAMING_JOBS[args.name].start(
        spark, args.data, args.folder, args.interval
    )
    _show(args, {args.name: running_job.finish()})


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the monthly summary and each district's highest prices."""
    _show_reports(
        args, publish.publish_and_report(_open_existing_warehouse(spark, args))
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard tables for saved filters or the specified districts."""
    if args.choices:
        choices = spark.read.schema(REGION_CHOICES_SCHEMA).parquet(args.choices)
    else:
        choices = spark.createDataFrame([(1, args.regions)], REGION_CHOICES_SCHEMA)
    tables = publish.publish_dashboard(_open_existing_warehouse(spark, args), choices)
    _show(args, {"Headline cards": tables["cards"].orderBy("choice_id")})


def _market(spark: SparkSession, args: Namespace) -> None:
    """Clean the low-rise, lease and auction feeds, and write the monthly market mart."""
    warehouse = _open_existing_warehouse(spark, args)
    output_warehouse = Warehouse(
        spark, args.output or warehouse.root, database=args.database
    )
    feeds = read_inputs(
        spark, args.feeds, "raw_villa_trades", "raw_leases", "auction_lots"
    )
    mart = build_market_mart(output_warehouse, warehouse.sales(), *feeds)
    _show(args, {"Market": mart.orderBy("lawd_cd", "ym")})


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the three mart views."""
    views.publish_to_session(spark, _open_existing_warehouse(spark, args).root)
    _show(args, {"Result": spark.sql(args.statement)})


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded paths for a retention job to expire."""
    for path in find_superseded_paths(spark, args.folder):
        print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a warehouse or a directory of input tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(args, {args.name: result})


def _build_fetch_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--service-url", help=f"call this service, with {SERVICE_KEY_ENV_VAR}"
    )
    source_group.add_argument(
        "--archive", help="take the answers from this response log instead"
    )
    add_option = parser.add_argument_group("calling the service").add_argument
    add_option("--connections", type=int, default=4, help="calls under way at once")
    add_option(
        "--pause", type=float, default=ScanPolicy.pause, help="seconds between calls"
    )
    add_option(
        "--timeout",
        type=float,
        default=Endpoint.timeout,
        help="seconds to wait for an answer",
    )
    add_option(
        "--max-attempts",
        type=int,
        default=ScanPolicy.max_attempts,
        help="calls per page",
    )
    retry_kwargs = {
        "type": float,
        "metavar": "SECONDS",
        "help": "before the next attempt",
    }
    add_option(
        "--wait-after-bad-status",
        default=ScanPolicy.wait_after_bad_status,
        **retry_kwargs,
    )
    add_option(
        "--wait-after-no-answer",
        default=ScanPolicy.wait_after_no_answer,
        **retry_kwargs,
    )
    return parser


def _build_parser() -> ArgumentParser:
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "warehouse", help="the folder of the sales table and its side tables"
    )
    warehouse_options.add_argument(
        "--history", help="Parquet files of earlier sales that start the table"
    )
    warehouse_options.add_argument(
        "--database", help="also publish the table and marts in this database"
    )

    fetch_options = _build_fetch_options_parser()

    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )

    range_options = ArgumentParser(add_help=False)
    range_options.add_argument(
        "--districts", nargs="+", default=list(DISTRICT_NAMES), metavar="CODE"
    )
    range_options.add_argument(
        "--start", type=runs.checked_month, required=True, metavar="YYYYMM"
    )
    range_options.add_argument(
        "--end", type=runs.checked_month, required=True, metavar="YYYYMM"
    )

    parser = ArgumentParser(
        "flatledger", description="Collect, store and analyse housing sales."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="N", help="rows to print"
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command("bootstrap", _bootstrap, warehouse_options)

    add_command("backfill", _backfill, warehouse_options, fetch_options, range_options)
    add_command("profile", _profile, warehouse_options, fetch_options, range_options)

    refresh_parser = add_command("refresh", _refresh, warehouse_options, fetch_options)
    refresh_parser.add_argument(
        "--districts", nargs="+", metavar="CODE", help="a retry keeps its own"
    )
    refresh_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the run time; give the same one to each stage of a run",
    )
    refresh_parser.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    refresh_parser.add_argument("--stage", choices=["extract", "load", "publish"])

    resume_parser = add_command("resume", _resume, warehouse_options, fetch_options)
    resume_parser.add_argument(
        "--runs", help="the runs to finish, if not the warehouse's own"
    )
    resume_parser.add_argument(
        "--responses", help="their response log, if not the warehouse's own"
    )

    load_parser = add_command("load", _load, warehouse_options)
    load_parser.add_argument("records")
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--whole-batches", action="store_true", help="a bad record fails its batch"
    )
    mode_group.add_argument(
        "--refresh-summary", action="store_true", help="update the stored summary"
    )

    add_command("load-staged", _load_staged, warehouse_options).add_argument("batches")

    add_command("ingest", _ingest, warehouse_options, stream_options).add_argument(
        "responses"
    )

    stream_parser = add_command("stream", _stream, stream_options)
    stream_parser.add_argument("name", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "data", help="the folder of the input tables, to which files are added"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its checkpoint and its result"
    )

    add_command("publish", _publish, warehouse_options)

    filter_group = add_command(
        "dashboard", _dashboard, warehouse_options
    ).add_mutually_exclusive_group()
    filter_group.add_argument("--choices", help="Parquet files of saved filters")
    filter_group.add_argument(
        "--regions", nargs="*", metavar="NAME", help="all, if not given"
    )

    market_parser = add_command("market", _market, warehouse_options)
    market_parser.add_argument(
        "feeds", help="the folder of raw_villa_trades, raw_leases and auction_lots"
    )
    market_parser.add_argument(
        "--output", help="where to write, if not to the warehouse"
    )

    add_command("sql", _sql, warehouse_options).add_argument("statement")
    add_command("superseded", _superseded).add_argument(
        "folder", help="of a warehouse or a stream"
    )

    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28} {query_fn.__doc__}" for name, query_fn in discover_queries().items()
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query_parser.add_argument("data", help="a warehouse, or a folder of input tables")
    query_parser.add_argument(
        "--output", help="write the result to this new folder as Parquet"
    )
    return parser
