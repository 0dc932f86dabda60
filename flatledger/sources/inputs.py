"""Read the input tables from a directory.

Each table is stored either as ``<name>.parquet`` or as a warehouse table in ``<name>/``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatledger.schemas import INPUT_SCHEMAS, MONTH_PARTITION
from flatledger.sources.tables import Table

MAX_BYTES_PER_TRIGGER = 64 * 2**30


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table stored as plain Parquet."""
    return f"{data_dir}/{name}.parquet"


def get_warehouse_table(spark: SparkSession, root: str, name: str) -> Table:
    """Return the named input table in the warehouse at ``root``."""
    layout = (
        {"partition": MONTH_PARTITION, "section": "lawd_cd"}
        if name == "apt_trade"
        else {}
    )
    return Table(spark, f"{root}/{name}", INPUT_SCHEMAS[name], **layout)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    table = get_warehouse_table(spark, data_dir, name)
    if table.exists():
        return table.read()
    return spark.read.schema(table.schema).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def repartition_for_parsing(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition ``df`` by its unique ``key_col`` so that parsing uses every core.

    Text compresses so well that even a large input may produce only a few file splits.
    The shuffle is skipped if ``df`` already has enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key_col)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the API response log, repartitioned for parsing."""
    return repartition_for_parsing(
        read_input(spark, data_dir, "api_responses"), "response_id"
    )


def read_feed(
    spark: SparkSession, data_dir: str, name: str = "raw_trades"
) -> DataFrame:
    """Read a feed of raw sale records, repartitioned for parsing."""
    return repartition_for_parsing(read_input(spark, data_dir, name), "src_seq")


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files under ``path``, regardless of age, in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The file source rejects a direct path to a single file, but accepts a glob that matches it.
    return stream_files(spark, input_path(data_dir, f"{{{name}}}"), INPUT_SCHEMAS[name])
