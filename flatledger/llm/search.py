"""Exact top-k search by inner product, with block-max pruning.

The candidates of a shard are grouped into blocks. Each block stores a forward index (its vectors)
and the maximum and minimum weight of each dimension. Summed over a query's terms, these give an
upper bound on any score in the block. Each query scans blocks in descending order of that bound and
stops once it falls below the k-th score (Mallia, Suel and Tonellotto, "Faster learned sparse
retrieval with block-max pruning", 2024).

Neither side is broadcast or collected. Both are split into partitions of bounded size, each query
group is cogrouped with each shard, and only k rows per query and shard reach the final ranking.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from flatledger.llm import arrays
from flatledger.llm.documents import NULL_ID_SENTINEL
from flatledger.llm.tasks import add_package_to_worker_path

BLOCK_ROWS = 32
# Queries score more blocks each round before updating their k-th score, up to this limit.
_MAX_BLOCKS_PER_ROUND = 32
# When sizing groups and shards, a vector counts as one row per this many dimensions.
_DIMENSIONS_PER_ROW = 128
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor; return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    group_rows: int = 2048,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` of each query's top ``k``.

    ``queries`` has ``query_id`` and ``candidates`` has ``vec_id``, each with an integer ``vector``;
    other columns are ignored. Vectors that are null or contain a null are dropped, and short ones
    are zero-padded. Ties are broken by ascending ``vec_id``, nulls last, and scores beyond 64 bits
    saturate. With ``exclude_own``, candidates with the same id as the query are excluded. Duplicate
    candidates are returned once per row, while duplicate queries are deduplicated; different
    vectors with the same query id are ranked separately.
    """
    queries = _filter_valid_vectors(queries, "query_id").distinct()
    candidates = _filter_valid_vectors(candidates, "vec_id")
    num_groups = _estimate_partition_count(queries, group_rows)
    num_shards = _estimate_partition_count(candidates, shard_rows)
    num_shards = max(
        num_shards,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / num_groups),
    )
    # Cap duplicates of a row at k, since no more can appear in the top k.
    copies = array_repeat(lit(0), least("count", lit(k)).cast("int"))
    capped_df = (
        candidates.groupBy("id", "vector").count().withColumn("copy", explode(copies))
    )
    add_package_to_worker_path()
    shard_results_df = (
        _replicate_across_grid(queries, ("group", num_groups), ("shard", num_shards))
        .cogroup(
            _replicate_across_grid(
                capped_df, ("shard", num_shards), ("group", num_groups)
            )
        )
        .applyInArrow(
            partial(_search_shard, k=k, exclude_own=exclude_own),
            "query_id long, query long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query").orderBy(
        desc("score"), asc_nulls_last("vec_id")
    )
    ranked_df = shard_results_df.withColumn(
        "rank", row_number().over(rank_window)
    ).where(col("rank") <= k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    typed_df = df.select(
        col(id_col).cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return typed_df.where(~exists("vector", isnull))


def _estimate_partition_count(df: DataFrame, rows_per_partition: int) -> int:
    count, num_dims = df.agg(F.count("*"), F.max(size("vector"))).first()
    return max(
        math.ceil(
            count
            * math.ceil((num_dims or 1) / _DIMENSIONS_PER_ROW)
            / rows_per_partition
        ),
        1,
    )


def _replicate_across_grid(
    df: DataFrame, partition_axis: tuple[str, int], replication_axis: tuple[str, int]
):
    """Hash-partition rows along one grid axis and replicate each partition along the other."""
    content_hash = xxhash64("id", "vector")
    return df.select(
        "id",
        "vector",
        content_hash.alias("content"),
        pmod(content_hash, lit(partition_axis[1])).cast("int").alias(partition_axis[0]),
        explode(sequence(lit(0), lit(replication_axis[1] - 1))).alias(
            replication_axis[0]
        ),
    ).groupBy("group", "shard")


class BlockIndex:
    """Index of similar vectors in blocks. ``rows`` maps each slot to its row, or -1 for padding."""

    def __init__(self, vectors: np.ndarray):
        order = np.concatenate(list(self._clusters(vectors, np.arange(len(vectors)))))
        padding = (0, -len(order) % BLOCK_ROWS)
        self.rows = np.pad(order, padding, constant_values=-1).reshape(-1, BLOCK_ROWS)
        self.forward = vectors[np.pad(order, padding, "edge").reshape(-1, BLOCK_ROWS)]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    @classmethod
    def _clusters(cls, vectors: np.ndarray, rows: np.ndarray):
        """Recursively bisect rows on the highest-variance dimension until each part fits a block."""
        if len(rows) <= BLOCK_ROWS:
            yield rows
            return
        split_dim = vectors[rows].astype(np.float64, copy=False).var(axis=0).argmax()
        split_idx = math.ceil(len(rows) / BLOCK_ROWS) // 2 * BLOCK_ROWS
        for part in np.split(
            rows[np.argsort(vectors[rows, split_dim], kind="stable")], [split_idx]
        ):
            yield from cls._clusters(vectors, part)

    def search(
        self, queries: np.ndarray, k: int, excluded: tuple[np.ndarray, np.ndarray]
    ):
        """Return query index, row and score of each query's top k outside its ``excluded`` range."""
        bounds = _scores_to_int64(
            queries.clip(min=0) @ self.highest.T + queries.clip(max=0) @ self.lowest.T
        )
        order = np.argsort(-bounds, axis=1)
        kth_scores = np.full(len(queries), _NO_SCORE)
        top_k, num_scanned = np.empty((3, 0), np.int64), 0
        while True:
            round_blocks = order[
                :,
                num_scanned : num_scanned + min(num_scanned + 1, _MAX_BLOCKS_PER_ROUND),
            ]
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(bounds, round_blocks, axis=1) >= kth_scores[:, None]
            )
            if not len(query_idx):
                return top_k
            block_idx = round_blocks[query_idx, block_pos]
            scores = self._score(queries, query_idx, block_idx)
            pair_idx, slot = np.nonzero(scores >= kth_scores[query_idx, None])
            query_idx = query_idx[pair_idx]
            row = self.rows[block_idx[pair_idx], slot]
            is_eligible = (row >= 0) & (
                (row < excluded[0][query_idx]) | (row >= excluded[1][query_idx])
            )
            top_k = np.hstack(
                (
                    top_k,
                    np.stack((query_idx, row, scores[pair_idx, slot]))[:, is_eligible],
                )
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = arrays.expand_ranges(0, arrays.runs(top_k[0])[1])
            kth_scores[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            top_k = top_k[:, rank < k]
            num_scanned = num_scanned + round_blocks.shape[1]

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Score one block at a time against all the queries that scan it in this round."""
        scores = np.empty((len(query_idx), BLOCK_ROWS), queries.dtype)
        order = np.argsort(block_idx)
        for pair_idx in np.split(order, arrays.runs(block_idx[order])[0][1:]):
            scores[pair_idx] = (
                queries[query_idx[pair_idx]] @ self.forward[block_idx[pair_idx[0]]].T
            )
        self.blocks_scored += len(query_idx)
        return _scores_to_int64(scores)


def _scores_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
    ).astype("i8")


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Build equal-width matrices: float64 if all inner products stay exact, else Python ints."""
    flattened = [
        arrays.flatten_lists(table["vector"].combine_chunks()) for table in tables
    ]
    num_dims = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrices.append(np.zeros((len(offsets) - 1, num_dims), np.int64))
        matrices[-1][np.arange(num_dims) < np.diff(offsets)[:, None]] = values
    score_bound = np.dot(
        *(np.abs(matrix.astype(np.float64)).max(axis=0) for matrix in matrices)
    )
    return [
        matrix.astype(np.float64 if score_bound < 2**52 else object)
        for matrix in matrices
    ]


def _search_shard(
    queries: pa.Table, shard: pa.Table, *, k: int, exclude_own: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    query_idx, row, score = np.empty((3, 0), np.int64)
    if len(queries) and len(shard):
        query_ids, candidate_ids = (
            table["id"].fill_null(NULL_ID_SENTINEL).to_numpy()
            for table in (queries, shard)
        )
        sides = ("left", "right" if exclude_own else "left")
        excluded = tuple(
            np.searchsorted(candidate_ids, query_ids, side) for side in sides
        )
        query_vectors, candidate_vectors = _to_matrices(queries, shard)
        query_idx, row, score = BlockIndex(candidate_vectors).search(
            query_vectors, k, excluded
        )
    columns = {
        "query_id": queries["id"].take(query_idx),
        "query": queries["content"].take(query_idx),
        "vec_id": shard["id"].take(row),
        "score": score,
    }
    return pa.table(columns)
