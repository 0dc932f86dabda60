"""Word- and byte-level substring deduplication exactly match the reference implementations."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatledger.llm import arrays, queries, repeats, sql
from flatledger.llm.prefix_free import split_phrases, build_suffix_array
from flatledger.llm.repeated_bytes import remove_repeated_bytes
from flatledger.llm.repeated_words import remove_repeated_words
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    make_text,
    run_sql,
)
from tests.support import assert_same_rows, read_table, rows, collect_tuples


def make_two_letter_texts(separator, count=120):
    """Generate texts from a two-letter alphabet so short substrings often repeat and overlap."""
    rng = random.Random(7)
    return [
        (n, separator.join(rng.choices("ab", k=rng.randrange(200))))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("corpus", "window", "seed"),
    [
        (make_edge_case_documents(), 35, 9),
        (make_edge_case_documents(), 1, 9),
        (make_two_letter_texts(" "), 14, 3),
    ],
    ids=["awkward", "single words", "two words"],
)
def test_repeated_words_match_brute_force(spark, corpus, window, seed):
    result_df = remove_repeated_words(
        make_documents_df(spark, corpus), window, seed, keep_spacing=False
    )
    assert_same_rows(
        result_df, brute_force.reference_remove_repeated_words(corpus, window)
    )


def test_many_buckets_per_task_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RECORDS_PER_BUCKET", 50)
    corpus = make_edge_case_documents()
    result_df = remove_repeated_words(
        make_documents_df(spark, corpus), keep_spacing=False
    )
    assert_same_rows(result_df, brute_force.reference_remove_repeated_words(corpus, 35))


def test_preserves_whitespace_of_remaining_words(spark):
    corpus = [
        (1, " Title\n\nx y z\n\tindented  end\n"),
        (2, "start x y z "),
        (3, "x y z"),
    ]
    result_df = remove_repeated_words(make_documents_df(spark, corpus), window=3)
    assert dict(collect_tuples(result_df, "doc_id", "text")) == {
        1: " Title\n\nindented  end\n",
        2: "start ",
        3: "",
    }


def test_length_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    lengths = []
    original_find_spans = repeats.find_spans

    def find_spans_spy(candidates, search, *args):
        lengths.append(search.keywords["length"])
        return original_find_spans(candidates, search, *args)

    monkeypatch.setattr(repeats, "find_spans", find_spans_spy)
    corpus = [
        (n, " ".join(f"w{n}x{i} {i} to {i}" for i in range(60))) for n in range(3)
    ]
    result_df = remove_repeated_words(
        make_documents_df(spark, corpus), window=35, seed=2
    )
    assert lengths == [2, 4]
    assert collect_tuples(result_df, "n_removed") == [(0,)] * 3


def test_substring_dedup_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "documents", sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(queries.substring_dedup(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("corpus", "length", "seed"),
    [
        (make_edge_case_documents(), 100, 32),
        (make_two_letter_texts(""), 15, 3),
        (make_two_letter_texts("", count=5), 1, 32),
    ],
    ids=["awkward", "two letters", "single bytes"],
)
def test_repeated_bytes_match_brute_force(spark, corpus, length, seed):
    result_df = remove_repeated_bytes(
        make_documents_df(spark, corpus), length, seed, whole_characters=False
    )
    assert_same_rows(
        result_df, brute_force.reference_remove_repeated_bytes(corpus, length)
    )


def test_frequent_line_spanning_range_partitions_matches_brute_force(spark):
    line = make_text("line", 13)[:90]
    corpus = [
        (n, f"{make_text(n % 37, 2)} {line} {make_text(-(n % 41), 2)}")
        for n in range(900)
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, corpus), whole_characters=False
    )
    assert_same_rows(
        result_df, brute_force.reference_remove_repeated_bytes(corpus, 100)
    )


def test_texts_sharing_a_doc_id_are_treated_as_separate_documents(spark):
    docs_df = spark.range(150_000).selectExpr(
        "7 AS doc_id", "id", "concat('text ', id) AS text"
    )
    result_df = remove_repeated_words(
        docs_df.union(docs_df.where("id % 2 = 0")), window=2
    )
    assert result_df.where("n_removed != if(id % 2 = 0, 2, 0)").isEmpty()


def test_does_not_split_multibyte_characters(spark):
    corpus = [(1, "é0123456789😀"), (2, "©0123456789😁")]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, corpus), length=10
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "text", "n_removed") == [
        (corpus[0][1], 0),
        ("©😁", 10),
    ]


def test_suffix_array_dedup_hashes_match_brute_force(spark, small_dir):
    corpus = collect_tuples(read_table(small_dir, "documents"), "doc_id", "text")
    expected = rows(brute_force.reference_remove_repeated_bytes(corpus, 100))
    for row in expected:
        row["n_spans"] = len(row.pop("removed"))
        row["kept_sha256"] = sha256(row.pop("text")).hexdigest()
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)


@st.composite
def repetitive_texts(draw):
    fragments = draw(
        st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=5)
    )
    text_strategy = st.lists(st.sampled_from(fragments), max_size=12).map(b"".join)
    return draw(st.lists(text_strategy, min_size=1, max_size=8))


@settings(max_examples=300, deadline=None)
@given(repetitive_texts(), st.integers(1, 120))
def test_prefix_free_parsing_builds_sorted_suffix_array(texts, depth):
    data, offsets = arrays.flatten_bytes(pa.array(texts))
    actual = [
        data[start : start + depth].tobytes()
        for start in build_suffix_array(data, offsets, depth)
    ]
    windows = [
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    ]
    assert actual == sorted(windows)


def test_shifted_duplicates_add_little_to_phrase_dictionary():
    def measure_dictionary_bytes(texts):
        data, offsets = arrays.flatten_bytes(pa.array(texts))
        return (
            arrays.gather_slices(data, *split_phrases(data, offsets)[:2])
            .unique()
            .total_values_length
        )

    text = make_text("text", 2000)
    shifted_texts = [f"{'x' * shift} {text}" for shift in range(20)]
    assert measure_dictionary_bytes(shifted_texts) < 1.1 * measure_dictionary_bytes(
        [text]
    )


@pytest.mark.parametrize("sift", [repeats.sift_repeated, repeats.sift_later])
def test_hot_fingerprint_is_shuffled_once_per_task(sift):
    spans = np.array([(doc_id, 0, 0, 1) for doc_id in range(1000)], repeats.SPAN_DTYPE)
    fingerprints = np.full(1000, 5, np.uint64)
    duplicates, shuffle_records = sift(
        repeats.make_occurrences(fingerprints, fingerprints, spans)
    )
    assert len(shuffle_records) == 1 and set(duplicates["doc"]) >= set(range(1, 1000))
