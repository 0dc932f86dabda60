"""Near-duplicate groups match brute-force pairwise comparison, regardless of tile size."""

import numpy as np
import pytest

from flatledger.llm import arrays, hyperminhash, linking, queries, sql
from flatledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_documents,
    make_documents_df,
    replace_random_words,
    make_text,
    run_sql,
)
from tests.support import assert_same_rows, collect_tuples


def test_edge_cases_match_brute_force(spark):
    corpus = make_edge_case_documents()
    result_df = find_near_duplicates(make_documents_df(spark, corpus))
    assert_same_rows(result_df, brute_force.near_duplicates(corpus, 5, 0.8))


def test_groups_spanning_many_tiles_match_brute_force(spark):
    base = make_text("base", 120)
    boilerplate = make_text("boilerplate", 50)
    edit_chain = [make_text("chain", 90)]
    for step in range(60):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    outlier = replace_random_words(base, "outlier", 5)
    texts = [
        *(replace_random_words(base, n, 1 + n % 5) for n in range(150)),
        *(replace_random_words(outlier, n, 1) for n in range(5)),
        *(f"{boilerplate} {make_text(n, 1 + n % 25)}" for n in range(100)),
        *edit_chain,
    ]
    corpus = list(enumerate(texts))
    result_df = find_near_duplicates(
        make_documents_df(spark, corpus), 3, 0.85, tile_nodes=16
    )
    assert_same_rows(result_df, brute_force.near_duplicates(corpus, 3, 0.85))


def test_groups_long_near_duplicates_without_pairwise_fallback(spark, monkeypatch):
    monkeypatch.setattr(linking, "_meetings", None)
    text = make_text("long", 6000)
    corpus = [(doc_id, replace_random_words(text, doc_id, 3)) for doc_id in range(120)]
    result_df = find_near_duplicates(make_documents_df(spark, corpus), tile_nodes=128)
    assert collect_tuples(result_df, "component_id") == [(0,)] * 120


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    compared_node_counts = []
    original_meetings = linking._meetings

    def meetings_spy(planned_df):
        compared_node_counts.append(planned_df.select("node").distinct().count())
        return original_meetings(planned_df)

    monkeypatch.setattr(linking, "_meetings", meetings_spy)
    pages = [f"{make_text('template', 160)} {make_text(i, 40)}" for i in range(300)]
    corpus = list(
        enumerate(pages + [replace_random_words(page, 0, 1) for page in pages[:10]])
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, corpus), 3, 0.85, tile_nodes=16
    )
    assert_same_rows(result_df, brute_force.near_duplicates(corpus, 3, 0.85))
    assert 0 < max(compared_node_counts) <= 20


def test_links_pairs_at_threshold_but_not_below(spark):
    corpus = []
    for pair_id in range(400):
        scale = 1 + pair_id // 2 % 20
        words = [f"w{pair_id}x{i}" for i in range(20 * scale + 2)]
        prefix = words[: 17 * scale + 2 - pair_id % 2]
        corpus += [(2 * pair_id, " ".join(words)), (2 * pair_id + 1, " ".join(prefix))]
    result_df = find_near_duplicates(make_documents_df(spark, corpus), 3, 0.85)
    dropped = sorted(
        collect_tuples(result_df.where("NOT kept"), "doc_id", "component_id")
    )
    assert dropped == [(first_id + 1, first_id) for first_id in range(0, 800, 4)]


def test_keeps_one_row_per_group(spark):
    text = make_text("text", 200)
    corpus = [
        (3, text),
        (2, replace_random_words(text, 0, 1)),
        (2, replace_random_words(text, 0, 1)),
        (4, ""),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, corpus)).orderBy(
        "doc_id"
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == corpus[2:]


def test_query_matches_reference_sql(spark, ordinary_dir):
    expected = run_sql(ordinary_dir, "documents", sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.minhash_near_dedup(spark, ordinary_dir), expected)


def sample_similarity_estimates(size, intersection_size, trials):
    rng = np.random.default_rng(size + intersection_size)
    for _ in range(trials):
        hashes = rng.integers(2**64, size=2 * size - intersection_size, dtype=np.uint64)
        pair_hashes = np.concatenate((np.sort(hashes[:size]), np.sort(hashes[-size:])))
        registers = hyperminhash.compute_registers(
            pair_hashes, arrays.lengths_to_offsets([size, size])
        )
        yield hyperminhash.estimate_jaccard(
            registers[0], registers[1:], size, np.array([size])
        )[0]


@pytest.mark.parametrize("size", [18, 180, 9000])
def test_jaccard_estimates_are_unbiased_and_above_lower_bound(size):
    estimates = np.array(
        list(sample_similarity_estimates(size, size * 8 // 9, trials=200))
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.min() > hyperminhash.estimate_lower_bound(0.8)


def test_jaccard_estimates_correct_for_register_collisions():
    estimates = np.array(list(sample_similarity_estimates(3000, 0, trials=3000)))
    assert estimates.min() < 0 and abs(estimates.mean()) < 6e-5


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_documents_df(spark, []), threshold=0)
