"""Table schemas and column groups.

Every read uses an explicit schema, because inference would turn the district code ``03110`` or the
month ``01`` into a number.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def make_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SALES_SCHEMA = make_schema(
    lawd_cd=TEXT,
    apt_name=TEXT,
    price=INT,
    build_year=INT,
    deal_year=INT,
    deal_month=TEXT,
    deal_day=TEXT,
    deal_date=DATE,
    area=DOUBLE,
    dong=TEXT,
    floor=INT,
    req_gbn=TEXT,
    estate_agent_sgg_nm=TEXT,
    buyer_gbn=TEXT,
    seller_gbn=TEXT,
    apt_seq=TEXT,
    cno=TEXT,
    srg_mode=TEXT,
    created_at=TIMESTAMP,
)

# A sale's natural key, the columns that an upsert updates, and those set only on insert.
SALE_KEY = ("lawd_cd", "apt_name", "area", "floor", "deal_date", "price")
MUTABLE_COLUMNS = (
    "req_gbn",
    "estate_agent_sgg_nm",
    "buyer_gbn",
    "seller_gbn",
    "cno",
    "srg_mode",
)
INSERT_ONLY_COLUMNS = tuple(
    name for name in SALES_SCHEMA.names if name not in SALE_KEY + MUTABLE_COLUMNS
)

# The sales table's partition column, which holds the contract month.
MONTH_PARTITION = "deal_ym"

# Each load logs one row for every district and contract month that it contains.
LOADS_SCHEMA = make_schema(lawd_cd=TEXT, deal_ym=INT, loaded_at=TIMESTAMP)

# The string columns of the basic feed, followed by those found only in the detailed feed.
RAW_COLUMNS = (
    "lawd_cd",
    "apt_name",
    "price",
    "build_year",
    "deal_year",
    "deal_month",
    "deal_day",
    "area",
    "dong",
    "floor",
    "req_gbn",
    "estate_agent_sgg_nm",
)
DETAIL_COLUMNS = ("buyer_gbn", "seller_gbn", "apt_seq", "cno", "srg_mode")
LOADER_COLUMNS = RAW_COLUMNS + DETAIL_COLUMNS

RAW_FEED_SCHEMA = make_schema(
    src_seq=LONG, batch_id=LONG, load_ts=TIMESTAMP, **dict.fromkeys(RAW_COLUMNS, TEXT)
)

DETAIL_FEED_SCHEMA = make_schema(
    src_seq=LONG,
    batch_id=LONG,
    load_ts=TIMESTAMP,
    **dict.fromkeys(LOADER_COLUMNS, TEXT),
    remark=TEXT,
)

STAGED_BATCHES_SCHEMA = make_schema(stage_id=LONG, staged_at=TIMESTAMP, payload=TEXT)

FETCH_RUNS_SCHEMA = make_schema(
    run_id=LONG,
    run_kind=TEXT,
    started_at=TIMESTAMP,
    lawd_cd_list=ArrayType(TEXT),
    start_ymd=TEXT,
    end_ymd=TEXT,
)

RESPONSES_SCHEMA = make_schema(
    response_id=LONG,
    run_id=LONG,
    lawd_cd=TEXT,
    deal_ymd=TEXT,
    page_no=INT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    error_kind=TEXT,
    body=TEXT,
)

# The key of a sales API request, shared by all of its pages and attempts.
REQUEST_KEY = ("run_id", "lawd_cd", "deal_ymd")

DISTRICTS_SCHEMA = make_schema(lawd_cd=TEXT, province_nm=TEXT, agent_area_nm=TEXT)

REGION_CHOICES_SCHEMA = make_schema(choice_id=LONG, sgg_names=ArrayType(TEXT))

LEASE_FEED_SCHEMA = make_schema(
    lease_id=LONG,
    lawd_cd=TEXT,
    apt_name=TEXT,
    dong=TEXT,
    area=TEXT,
    floor=TEXT,
    deal_year=TEXT,
    deal_month=TEXT,
    deal_day=TEXT,
    deposit=TEXT,
    monthly_rent=TEXT,
)

AUCTION_LOTS_SCHEMA = make_schema(
    lot_id=LONG,
    round_no=INT,
    bid_date=DATE,
    lawd_cd=TEXT,
    dong=TEXT,
    apt_name=TEXT,
    area=DOUBLE,
    floor=INT,
    appraisal_won=LONG,
    min_bid_won=LONG,
    notice=TEXT,
)

INPUT_SCHEMAS = {
    "apt_trade": SALES_SCHEMA,
    "raw_trades": RAW_FEED_SCHEMA,
    "raw_detail_trades": DETAIL_FEED_SCHEMA,
    "raw_villa_trades": RAW_FEED_SCHEMA,
    "raw_leases": LEASE_FEED_SCHEMA,
    "staged_batches": STAGED_BATCHES_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "region_choices": REGION_CHOICES_SCHEMA,
    "auction_lots": AUCTION_LOTS_SCHEMA,
}
