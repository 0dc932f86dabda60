"""Pruned search returns the same results as brute-force scoring of every pair."""

import math

import numpy as np
import pytest

from flatledger.llm import queries, sql
from flatledger.llm.search import BlockIndex, quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, run_sql
from tests.support import assert_same_rows, collect_tuples


def search(spark, query_rows, candidates, *args, **kwargs):
    return top_inner_products(
        make_documents_df(spark, query_rows, "query_id long, vector array<long>"),
        make_documents_df(spark, candidates, "vec_id long, vector array<long>"),
        *args,
        **kwargs,
    )


@pytest.mark.parametrize("exclude_own", [True, False])
def test_ties_and_edge_case_vectors_match_brute_force(spark, exclude_own):
    rng = np.random.default_rng(1)
    candidates = list(enumerate(rng.integers(-2, 3, (900, 4)).tolist()))
    candidates += [(900 + i, [2, 2, 2, 2]) for i in range(300)] + [
        (5, [3, 3, 0, 0])
    ] * 40
    edge_cases = [
        (2000, None),
        (2001, [1, None]),
        (2002, []),
        (2003, [9]),
        (None, [0, 9, 0, 0, 7]),
    ]
    query_rows = candidates[::37] + edge_cases + [candidates[0], (0, [-1, 0, 0, 0])]
    result_df = search(
        spark,
        query_rows,
        candidates + edge_cases,
        7,
        exclude_own,
        group_rows=16,
        shard_rows=200,
    )
    assert_same_rows(
        result_df,
        brute_force.top_inner_products(
            query_rows, candidates + edge_cases, 7, exclude_own
        ),
    )


def test_scores_beyond_float_precision_are_exact(spark):
    vectors = [(i, [2**30 + i, 2**30 - i, i % 3]) for i in range(80)]
    result_df = search(spark, vectors[:2], vectors, 100)
    assert_same_rows(
        result_df, brute_force.top_inner_products(vectors[:2], vectors, 100)
    )


@pytest.mark.parametrize(
    ("asked", "candidates"), [([], [(1, [1])]), ([(1, [1])], []), ([], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, asked, candidates):
    assert search(spark, asked, candidates).isEmpty()


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = 100 * rng.normal(size=(40, 16))
    vectors = (
        centroids[rng.integers(40, size=8000)] + 5 * rng.normal(size=(8000, 16))
    ).round()
    index = BlockIndex(vectors)
    no_exclusions = np.zeros(50, int)
    _, actual, _ = index.search(vectors[:50], 10, (no_exclusions, no_exclusions))
    expected = np.argsort(-vectors[:50] @ vectors.T, kind="stable")[:, :10]
    assert (actual.reshape(50, 10) == expected).all()
    assert index.blocks_scored < 0.4 * 50 * len(index.rows)


def test_quantize_floors_components_and_nulls_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [1.0, math.nan], [-math.inf], [None], None, []]
    embeddings_df = make_documents_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = collect_tuples(
        embeddings_df.select(quantize("embedding", 1024).alias("vector")), "vector"
    )
    assert [vector for (vector,) in actual] == [[512, -1], None, None, None, None, []]


def test_query_matches_reference_sql(spark, ordinary_dir):
    expected = run_sql(ordinary_dir, "embeddings", sql.TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(queries.exact_top_k(spark, ordinary_dir), expected)
