"""Each pipeline stage processes the output of the previous stage."""

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from flatledger.llm.inputs import BYTE_PAIR_FILE
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.sources.tables import read_table_if_exists
from tests.llm.corpora import make_documents_df, replace_random_words, make_text
from tests.llm.test_toxicity import LABEL_SCHEMA, make_toxic_text
from tests.support import rows, collect_tuples

PASSAGE = make_text("passage", 60)
ITEM = make_text("item", 30)
CLEAN_DOCS = [(doc_id, make_text(doc_id, 150)) for doc_id in range(1, 200)] + [
    (200, f"«{PASSAGE}»")
]
TOXIC_DOCS = [(doc_id, make_toxic_text(doc_id)) for doc_id in range(300, 330)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, replace_random_words(CLEAN_DOCS[1][1], 0, 1)),
    CLEAN_DOCS[2],
]
REPEATED_PASSAGE_DOC = (
    500,
    f"{make_text('before', 70)}[{PASSAGE}]{make_text('after', 70)}",
)
CONTAMINATED_DOC = (600, f"{make_text('leaking', 90)} {ITEM}")
EDGE_CASE_DOCS = [
    (700, None),
    (701, ""),
    (None, make_text("unnamed", 30)),
    (702, make_text("long", 50_000)),
]


def write_tables(spark, folder, corpus):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text"),
        "row": lit(1),
    }
    labels = [(doc_id, int((doc_id, text) in TOXIC_DOCS)) for doc_id, text in corpus]
    tables = {
        "documents": make_documents_df(spark, corpus).withColumns(
            extra_columns | {"n_removed": lit("mine")}
        ),
        "labels": make_documents_df(spark, labels, LABEL_SCHEMA),
        "benchmark": make_documents_df(
            spark, [(1, ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_pipeline_cleans_corpus_and_resumes_after_partial_run(
    spark, tmp_path, monkeypatch
):
    docs_df = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            REPEATED_PASSAGE_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_DOCS,
        ],
    )
    output_path = str(tmp_path / "output")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, str(tmp_path), output_path)
    completed_stages = [(name, None) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages + stages[2:])
    encoded_rows = rows(corpus_pipeline.run(spark, str(tmp_path), output_path))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))
    expected = {doc_id: text or "" for doc_id, text in CLEAN_DOCS + EDGE_CASE_DOCS}
    expected[500] = REPEATED_PASSAGE_DOC[1].replace(PASSAGE, "")
    assert {
        row["doc_id"]: tokenizer.decode(row["ids"]) for row in encoded_rows
    } == expected
    assert len(encoded_rows) == len(expected) and all(
        row["lossless"] for row in encoded_rows
    )
    assert all(row["n_chars"] == len(expected[row["doc_id"]]) for row in encoded_rows)
    for name, _ in stages[:-1]:
        stage_df = read_table_if_exists(spark, f"{output_path}/{name}")
        assert stage_df.dtypes == docs_df.dtypes and set(
            collect_tuples(stage_df, "n_removed")
        ) == {("mine",)}


@pytest.mark.parametrize("corpus", [[], [(1, None)]], ids=["no rows", "no text"])
def test_pipeline_handles_empty_corpus_and_null_text(spark, tmp_path, corpus):
    write_tables(spark, tmp_path, corpus)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_tuples(encoded_df, "doc_id", "ids") == [
        (doc_id, []) for doc_id, _ in corpus
    ]
