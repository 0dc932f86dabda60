"""Input tables for the corpus jobs, and the models trained on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from flatledger.llm.decontamination import with_last_sentence_as_answer
from flatledger.llm.toxicity import ToxicityModel, train_toxicity
from flatledger.sources.inputs import input_path, repartition_for_parsing

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_for_parsing(read_table(spark, data_dir, "documents"), "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark texts as question and answer pairs."""
    return with_last_sentence_as_answer(read_table(spark, data_dir, "benchmark"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)
