"""Retrieval finds every match meeting the threshold, and only contaminated text is flagged."""

import re
from collections import Counter

import numpy as np
import pytest

from flatledger.llm import queries
from flatledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    with_last_sentence_as_answer,
)
from flatledger.llm.wand import InvertedIndex
from tests.llm.corpora import make_documents_df, replace_random_words, make_text
from tests.support import assert_same_rows, read_table, rows, collect_tuples

# Synthetic benchmark items.
ITEMS = [
    (f"item{n}", make_text(f"question{n}", 30), make_text(f"answer{n}", 12))
    for n in range(30)
] + [
    ("short answer", make_text("sum", 20), "42"),
    ("long", make_text("essay", 900), None),
    ("tiny", "what is", "it"),
    ("empty", None, ""),
    (None, make_text("unnamed", 25), "yes"),
]
ITEM_SCHEMA = "item_id string, question string, answer string"


def make_contaminated_document(doc_id, leaked_text):
    return (
        doc_id,
        f"{make_text(doc_id, 31 * doc_id)} {leaked_text} {make_text(-doc_id, 100)}",
    )


def collect_verdicts(results):
    return {
        row["doc_id"]: [(leak["item_id"], leak["verdict"]) for leak in row["leaks"]]
        for row in rows(results)
        if row["contaminated"]
    }


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_block_max_wand_matches_brute_force(block, threshold):
    rng = np.random.default_rng(block * threshold)
    terms, entry_ids = np.unique(
        [rng.zipf(1.3, 4000) % 80, rng.integers(300, size=4000)], axis=1
    )
    impacts = rng.integers(1, 100, len(terms))
    index = InvertedIndex.build(terms.astype(np.uint64), entry_ids, impacts, block)
    query_ids = rng.integers(40, size=500)
    term_indices = rng.zipf(1.3, 500) % len(index.terms)

    scores = Counter()
    for query_id, query_term in set(zip(query_ids, index.terms[term_indices])):
        for entry_id, impact in zip(
            entry_ids[terms == query_term], impacts[terms == query_term]
        ):
            scores[query_id, entry_id] += impact
    expected = sorted(
        (*pair, score) for pair, score in scores.items() if score >= threshold
    )
    assert sorted(zip(*index.search(query_ids, term_indices, threshold))) == expected


def test_detects_and_classifies_each_leak_type(spark):
    (_, question, answer), essay_words = ITEMS[0], ITEMS[31][1].split()
    corpus = [
        make_contaminated_document(1, f"{question} {answer}"),
        make_contaminated_document(
            2,
            f"Q: “{question.upper()}”?\n\nThe answer is: {answer.replace(' ', ',  ')}!",
        ),
        make_contaminated_document(
            3, f"{replace_random_words(question, 0, 2)} {answer}"
        ),
        make_contaminated_document(4, question),
        make_contaminated_document(5, answer),
        make_contaminated_document(6, f"{ITEMS[30][1]} = 42"),
        make_contaminated_document(7, " ".join(essay_words[400:413])),
        make_contaminated_document(
            8, f"{ITEMS[1][1]} {make_text('between', 30_000)} {ITEMS[2][1]}"
        ),
        make_contaminated_document(9, ITEMS[34][1]),
        make_contaminated_document(10, " ".join(essay_words[400:412])),
        make_contaminated_document(11, " ".join(reversed(question.split()))),
        make_contaminated_document(12, "what is it 42 yes"),
        (13, ""),
        (14, None),
        (None, question),
    ]
    docs_df = make_documents_df(spark, corpus)
    items_df = make_documents_df(spark, ITEMS + ITEMS[:1], ITEM_SCHEMA)
    actual = rows(find_contamination(docs_df, items_df))
    assert collect_verdicts(actual) == {
        1: [("item0", "question_and_answer")],
        2: [("item0", "question_and_answer")],
        3: [("item0", "question_and_answer")],
        4: [("item0", "question")],
        5: [("item0", "answer")],
        6: [("short answer", "question_and_answer")],
        7: [("long", "excerpt")],
        8: [("item1", "question"), ("item2", "question")],
        9: [(None, "question")],
        None: [("item0", "question")],
    }
    assert_same_rows(find_contamination(docs_df, items_df, shard_words=1000), actual)
    assert (
        sorted(collect_tuples(drop_contaminated(docs_df, items_df), "doc_id", "text"))
        == corpus[9:14]
    )


def test_detects_item_across_passage_boundaries(spark):
    item = make_text("item", 10)
    corpus = [(offset, f"{make_text(offset, offset)} {item}") for offset in range(140)]
    items_df = make_documents_df(spark, [("item", item, "")], ITEM_SCHEMA)
    assert drop_contaminated(make_documents_df(spark, corpus), items_df).isEmpty()


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = make_documents_df(spark, [(1, make_text(1, 80))])
    items_df = make_documents_df(spark, [], ITEM_SCHEMA)
    assert collect_tuples(
        find_contamination(docs_df, items_df), "contaminated", "leaks"
    ) == [(False, [])]


def test_uses_last_sentence_of_plain_text_item_as_answer(spark):
    texts = [(1, "One. Is 1.5 two? No.\n"), (2, "Just this."), (3, None)]
    items_df = with_last_sentence_as_answer(
        make_documents_df(spark, texts, "item_id long, text string")
    )
    assert collect_tuples(items_df, "question", "answer") == [
        ("One. Is 1.5 two? ", "No.\n"),
        ("", "Just this."),
        ("", ""),
    ]


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, ordinary_dir
):
    def read_normalized_texts(table_name, id_column):
        records = collect_tuples(
            read_table(ordinary_dir, table_name), id_column, "text"
        )
        return {
            record_id: " ".join(re.findall(r"\w+", text.lower()))
            for record_id, text in records
        }

    items = read_normalized_texts("benchmark", "item_id")
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    verdicts = collect_verdicts(queries.benchmark_decontamination(spark, ordinary_dir))
    assert (
        expected
        and {
            (doc_id, item_id) for doc_id in verdicts for item_id, _ in verdicts[doc_id]
        }
        == expected
    )
