"""End-to-end tests for the command-line interface."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from flatledger.llm.cli import main
from flatledger.llm.inputs import BYTE_PAIR_FILE, SENTENCEPIECE_FILE
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.llm.token_files import read_token_files
from tests.llm.corpora import SCHEMA, make_documents_df, make_text
from tests.llm.test_toxicity import LABEL_SCHEMA, make_toxic_text


@pytest.fixture
def folders(tmp_path):
    return (str(tmp_path / str(i)) for i in count())


@pytest.fixture
def table(spark, folders):
    def write_table(rows, schema=SCHEMA):
        make_documents_df(spark, rows, schema).coalesce(1).write.parquet(
            path := next(folders)
        )
        return path

    return write_table


@pytest.fixture
def run(spark, folders):
    def run_command(command, input_path, *options):
        main([command, input_path, output_path := next(folders), *options])
        return output_path

    return run_command


def read_output_rows(path, *columns):
    return sorted(zip(*(pq.read_table(path)[name].to_pylist() for name in columns)))


def test_cleaning_commands_can_be_chained(table, run):
    passage = make_text("passage", 60)
    item = make_text("item", 30)
    original_text = f"<{passage}>"
    overlapping_text = f"{make_text(3, 90)}[{passage}]"
    corpus = [(1, original_text), (2, original_text), (3, overlapping_text), (4, item)]
    deduplicated_path = run("near-duplicates", table(corpus), "--drop")
    benchmark_path = table([(1, item)], "item_id long, text string")
    clean_path = run(
        "contamination", deduplicated_path, "--benchmark", benchmark_path, "--drop"
    )
    actual = read_output_rows(run("repeated-bytes", clean_path), "doc_id", "text")
    assert actual == [corpus[0], (3, f"{make_text(3, 90)}[]")]
    assert (
        read_output_rows(
            run("repeated-words", clean_path, "--window", "20"), "n_removed"
        )
        == [(58,)] * 2
    )


def test_model_trained_on_separate_table_drops_toxic_documents(table, run):
    training_path = table(
        [
            (n, make_toxic_text(n) if n % 4 == 0 else make_text(n, 80))
            for n in range(1, 200)
        ]
    )
    labels_path = table([(n, int(n % 4 == 0)) for n in range(1, 200)], LABEL_SCHEMA)
    docs_path = table([(1, make_toxic_text(1001)), (4, make_text(1004, 80))])
    output_path = run(
        "toxicity",
        docs_path,
        "--labels",
        labels_path,
        "--labelled",
        training_path,
        "--drop",
    )
    assert read_output_rows(output_path, "doc_id") == [(4,)]


def test_encode_decode_token_files_and_count_tokens_commands(spark, table, run):
    docs_path = table([(1, "Hello world")])
    tokenizer_args = ("--tokenizer", resolve_tokenizer_path(BYTE_PAIR_FILE))
    [(ids,)] = read_output_rows(run("encode", docs_path, *tokenizer_args), "ids")
    decoded_path = run("decode", table([(ids,)], "ids array<int>"), *tokenizer_args)
    assert read_output_rows(decoded_path, "text") == [("Hello world",)]
    token_files_path = run(
        "token-files", docs_path, *tokenizer_args, "--end-id", "50256"
    )
    assert read_token_files(spark, token_files_path).first()["ids"] == [*ids, 50256]
    counts_path = run(
        "count-tokens", docs_path, "--model", resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    assert read_output_rows(counts_path, "n_tokens") == [(2,)]


def test_unarchive_returns_pages_matching_filter(table, run):
    pages = [
        (1, "https://a.example/", "<p>same</p>"),
        (2, "https://b.example/", "<p>same</p>"),
    ]
    archive_path = run("archive", table(pages, "page_id long, url string, html string"))
    output_path = run("unarchive", archive_path, "--where", "url LIKE '%b.example%'")
    assert read_output_rows(output_path, "page_id", "url", "html") == pages[1:]


def test_search_reads_queries_from_separate_table(table, run):
    vectors_path = table(
        [(1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>"
    )
    queries_path = table([(1, [1.0, 0.0])], "query_id long, embedding array<float>")
    output_path = run(
        "search", vectors_path, "--queries", queries_path, "-k", "1", "--scale", "2"
    )
    assert read_output_rows(output_path, "query_id", "vec_id", "score") == [(1, 1, 4)]


def test_fails_fast_when_output_path_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["near-duplicates", str(tmp_path / "missing"), str(tmp_path)])
