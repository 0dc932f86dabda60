"""Document operators handle empty tables, invalid UTF-8 and arbitrary column names."""

import pytest
from pyspark.sql.functions import col, lit

from flatledger.llm import warc
from flatledger.llm.bpe import BytePairCodec, encode_documents
from flatledger.llm.decontamination import find_contamination
from flatledger.llm.inputs import BYTE_PAIR_FILE
from flatledger.llm.near_duplicates import drop_near_duplicates
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.llm.repeated_bytes import remove_repeated_bytes
from flatledger.llm.repeated_words import remove_repeated_words
from flatledger.llm.search import top_inner_products
from flatledger.llm.token_counts import UnigramModel, count_tokens
from flatledger.llm.token_files import read_token_files, write_token_files
from flatledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import make_documents_df, make_text
from tests.support import rows

# Intermediate and output column names used by the operators.
INTERNAL_COLUMNS = (
    "doc variant row results new starts stops windows node group leader digest sketch toxic weight"
    " unnamed first last order content payload id count shard"
).split()
RESULT_COLUMNS = "n_words N_REMOVED removed score passages leaks ids n_tokens".split()


def codec():
    return BytePairCodec(resolve_tokenizer_path(BYTE_PAIR_FILE))


def contamination(docs_df):
    items_df = docs_df.withColumns(
        {"item_id": lit(1), "question": col("text"), "answer": lit("")}
    )
    return find_contamination(docs_df, items_df)


OPERATORS = {
    "words": remove_repeated_words,
    "bytes": remove_repeated_bytes,
    "near": drop_near_duplicates,
    "contamination": contamination,
    "toxicity": lambda df: score_toxicity(df, train_toxicity(df, df)),
    "encode": lambda df: encode_documents(df, codec(), decode=True),
    "count": lambda df: count_tokens(df, UnigramModel({"a": -1})),
}


@pytest.fixture(scope="module")
def crowded(spark):
    # The second text is deliberately invalid UTF-8.
    corpus = [
        (1, make_text(1, 50).encode()),
        (2, b"\xa9 caf\xc3 \xff"),
        (3, None),
        (None, b""),
    ]
    extra_columns = {
        name: lit(1) for name in [*INTERNAL_COLUMNS, *RESULT_COLUMNS, "a.b c"]
    }
    docs_df = make_documents_df(spark, corpus, "doc_id int, text binary")
    return docs_df.withColumns(extra_columns | {"text": col("text").cast("string")})


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_and_empty_input_gives_same_schema(crowded, name):
    result_df = OPERATORS[name](crowded)
    actual = rows(result_df.withColumn("text", col("text").cast("binary")))
    assert {row["doc_id"] for row in actual} == {1, 2, 3, None} and len(actual) == 4
    assert all(
        row[column] == 1 for row in actual for column in [*INTERNAL_COLUMNS, "a.b c"]
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )

    empty_df = OPERATORS[name](crowded.where("doc_id = 99"))
    assert empty_df.dtypes == result_df.dtypes and not rows(empty_df)


@pytest.mark.parametrize("name", ["contamination", "toxicity", "encode", "count"])
def test_scoring_and_encoding_run_in_one_pass_without_shuffle(crowded, capsys, name):
    OPERATORS[name](crowded).explain()
    plan = capsys.readouterr().out
    assert plan.count("by_piece(") == 1 and "Exchange" not in plan


def test_writers_and_search_ignore_extra_columns(spark, crowded, tmp_path):
    write_token_files(crowded, str(tmp_path / "tokens"), codec(), end_id=0)
    assert read_token_files(spark, str(tmp_path / "tokens")).count() == 4

    pages_df = crowded.selectExpr("*", "doc_id page_id", "text url", "text html")
    warc.write_archives(pages_df, str(tmp_path))
    assert (
        warc.read_records(warc.read_index(spark, str(tmp_path)), str(tmp_path)).count()
        == 4
    )

    vectors_df = crowded.selectExpr(
        "*", "doc_id query_id", "doc_id vec_id", "array(1) vector"
    )
    assert top_inner_products(vectors_df, vectors_df, k=1).count() == 4
