"""Tests for the maximal segment scan and toxicity classification of unseen documents."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from flatledger.llm import inputs, queries
from flatledger.llm.segments import maximal_segments
from flatledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, replace_random_words, make_text
from tests.support import assert_same_rows, read_table, rows, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholder words that stand in for abusive language.
INSULTS = ["zorqface", "zorqbrain", "wuxhead", "jixxy"]


def make_toxic_text(seed):
    first, second, third = random.Random(seed).choices(INSULTS, k=3)
    return f"{make_text(seed, 40)} {first} {make_text(-seed, 5)} {second} {third} {make_text(seed + 0.5, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with many near-duplicates of one toxic text that contains a benign word."""
    duplicated_text = f"{make_toxic_text(9000)} teacup {make_text('copied', 200)}"
    corpus = [
        (n, make_toxic_text(n) if n % 8 == 0 else make_text(n, 80))
        for n in range(1, 600)
    ]
    corpus += [
        (1000 + 8 * n, replace_random_words(duplicated_text, n, 1)) for n in range(60)
    ] + [(601, None), (1, "")]
    labels = [(n, int(n % 8 == 0)) for n, _ in corpus] + [
        (8, 0),
        (2, None),
        (None, 1),
        (5000, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, corpus), make_documents_df(spark, labels, LABEL_SCHEMA)
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(scores) == brute_force.maximal_segments(scores)


def test_maximal_segments_runs_in_linear_time_without_merges():
    assert len(maximal_segments([1, -2] * 200_000)) == 200_000


def test_classifies_unseen_documents_correctly(spark, model):
    clean_docs = [(n, make_text(n, 10 * (n - 2000))) for n in range(2000, 2050)]
    clean_docs += [
        (2050, "a teacup and another teacup"),
        (2051, None),
        (2052, make_text("long", 100_000)),
    ]
    toxic_docs = [(n, make_toxic_text(n)) for n in range(3000, 3050)] + [
        (None, "ZORQLIPS! Zorqtoes!")
    ]
    filtered_df = drop_toxic(make_documents_df(spark, clean_docs + toxic_docs), model)
    assert sorted(collect_tuples(filtered_df, "doc_id", "text")) == clean_docs


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Wuxhead, señor jixxy", "zorqface zorqface zorqbrain"]
    text = f"{make_text(1, 30_000)} {passages[0]}. {make_text(2, 30_000)} {passages[1]}"
    first, second = rows(
        score_toxicity(make_documents_df(spark, [(1, text)] * 2).coalesce(1), model)
    )
    assert [
        text[span["start"] : span["stop"]] for span in first["passages"]
    ] == passages
    assert first["score"] > 0.9 and first == second


def test_training_respects_example_and_term_limits(spark):
    corpus = [
        (n, make_toxic_text(n) if n % 4 == 0 else make_text(n, 80))
        for n in range(1, 800)
    ]
    labels_df = make_documents_df(
        spark, [(n, int(n % 4 == 0)) for n, _ in corpus], LABEL_SCHEMA
    )
    small_model = train_toxicity(
        make_documents_df(spark, corpus), labels_df, max_examples=100, max_terms=3
    )
    assert (
        len(small_model.lexicon.terms) == 3
        and 10 < small_model.lexicon.toxic.max() < 50
    )


def test_scores_are_low_without_training_examples(spark):
    docs_df = make_documents_df(spark, [(1, make_toxic_text(1)), (2, "")])
    untrained_model = train_toxicity(
        docs_df, make_documents_df(spark, [], LABEL_SCHEMA)
    )
    assert all(
        0 < score < 0.1
        for (score,) in collect_tuples(
            score_toxicity(docs_df, untrained_model), "score"
        )
    )


def test_predicts_held_out_labels_without_leakage(spark, ordinary_dir, tmp_path):
    scored_rows = rows(queries.toxicity_scores(spark, ordinary_dir))
    true_labels = dict(
        collect_tuples(read_table(ordinary_dir, "labels"), "doc_id", "toxic")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in scored_rows
    )
    eval_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in eval_rows
    ) > 0.93 * len(eval_rows)

    flipped_label = when(inputs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = inputs.read_table(spark, ordinary_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{ordinary_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), scored_rows, tolerance=1e-6
    )
