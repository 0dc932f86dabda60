"""Results are unchanged when tasks fail after producing their output and are retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import SparkSession

from flatledger.llm import queries
from tests.llm.corpora import make_edge_case_documents, make_documents_df
from tests.support import assert_same_rows, rows

# Queries whose tasks write files or shuffle records that depend on the whole partition.
QUERIES = [
    queries.warc_round_trip,
    queries.token_file_round_trip,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.minhash_near_dedup,
]


def results_despite_failures(folder):
    """Run the queries with injected task failures; return results and the orphaned shard count.

    Must run in a separate process because the shared session allows only one attempt per task.
    """
    spark = (
        SparkSession.builder.master("local[2,2]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", str(folder / "scratch"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(self, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError

        return original_map_in_arrow(self, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    with spark:
        results = [rows(query(spark, str(folder))) for query in QUERIES]
        manifest_shard_count = spark.read.parquet(
            f"{folder}/scratch/*-tokens-*/manifest"
        ).count()
        return results, len(list(folder.rglob("*.ids"))) - manifest_shard_count


def test_output_from_failed_attempts_is_ignored(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = docs_df.selectExpr(
        "doc_id page_id", "'https://a.example/' || doc_id url", "text html"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_despite_failures, tmp_path)
        expected = [rows(query(spark, str(tmp_path))) for query in QUERIES]
        results, orphaned_shard_count = future.result()
    assert orphaned_shard_count > 0
    for actual_rows, expected_rows in zip(results, expected, strict=True):
        assert_same_rows(actual_rows, expected_rows)
