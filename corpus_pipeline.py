"""Clean, deduplicate and tokenize raw documents for training.

The pipeline filters toxic documents, drops near duplicates, removes later occurrences of repeated
passages, drops documents contaminated with benchmark items, and encodes the remaining text as
token IDs. Each stage is materialized before the next one reads it.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from flatledger.llm import inputs
from flatledger.llm.bpe import BytePairCodec, encode_documents
from flatledger.llm.decontamination import drop_contaminated
from flatledger.llm.documents import text_or_empty
from flatledger.llm.near_duplicates import drop_near_duplicates
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.llm.repeated_bytes import remove_repeated_bytes
from flatledger.llm.tasks import tidy_steps
from flatledger.llm.toxicity import drop_toxic
from flatledger.sources.scratch import materialize
from flatledger.sources.tables import overwrite_table, read_table_if_exists


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``data_dir``."""
    return drop_toxic(docs, inputs.train_toxicity_model(spark, data_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def suffix_array_dedup(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeats of 100-byte substrings and recompute ``n_chars``. Empty rows are kept."""
    deduplicated = remove_repeated_bytes(docs, length=100, report=False)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the benchmark in ``data_dir``."""
    return drop_contaminated(docs, inputs.read_benchmark(spark, data_dir))


def bpe_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    codec = BytePairCodec(resolve_tokenizer_path(inputs.BYTE_PAIR_FILE))
    encoded = encode_documents(docs, codec, decode=True)
    return encoded.withColumn("lossless", col("decoded") == text_or_empty()).drop(
        "text", "decoded"
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final result.

    Each stage is written under ``output``, and a rerun with the same path resumes after the last
    completed stage. Without ``output``, only the final stage is retained, in scratch space.
    """
    docs = inputs.read_documents(spark, data_dir)
    with tidy_steps(spark) as persist_result:
        for name, stage in STAGES:
            if not output:
                write = persist_result if name == STAGES[-1][0] else materialize
                docs = write(stage(spark, docs, data_dir), name)
            elif (
                checkpoint := read_table_if_exists(spark, f"{output}/{name}")
            ) is not None:
                docs = checkpoint
            else:
                docs = overwrite_table(stage(spark, docs, data_dir), f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder in which each stage is stored")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    encoded = run(spark, args.tables, args.output)
    encoded.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
