"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch per text and collapse identical shingle sets into one node.
2. Treat nodes that share an LSH band as candidates.
3. Group candidates with high enough estimated similarity into clusters, shuffling only sketches.
4. Verify edges within each cluster on the full sets. Their connected components are the result.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flatledger.llm import arrays, hyperminhash, repeats
from flatledger.llm.documents import DOCUMENT_KEY, select_keyed_rows, select_keyed_texts
from flatledger.llm.hyperminhash import Banding
from flatledger.llm.linking import Comparer, Loners, components_within_groups
from flatledger.llm.tasks import tidy_steps, total, with_group_aggregates
from flatledger.sources.scratch import materialize

TILE_NODES = 1024
# When sizing tiles of full sets, this many shingles count as one additional node.
_SHINGLES_PER_NODE = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A shingle is ``shingle_words`` consecutive words, or the whole text if shorter.
    Words are split on ASCII whitespace and ASCII-lowercased. A text without words is never linked.
    ``component_id`` is the lowest id in the connected component; ``kept`` marks rows with that id.

    Edges are verified on 64-bit hashes of all shingles. The false negative rate at the threshold is
    a few per million for the shortest texts and far lower otherwise. ``tile_nodes`` limits how many
    nodes a task compares at once and does not affect the result.
    """
    representative = col("leader.doc")
    is_representative = representative == col("doc")
    return _with_representatives(docs, shingle_words, threshold, tile_nodes).select(
        "doc_id",
        "n_shingles",
        when(is_representative, col("doc_id"))
        .otherwise(representative)
        .alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Keep the lowest-id document per cluster, as a single row even if several share that id."""
    clustered = _with_representatives(docs, shingle_words, threshold, tile_nodes)
    representatives = clustered.where(col("leader") == struct(*DOCUMENT_KEY))
    return (
        select_keyed_rows(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(representatives, DOCUMENT_KEY, "semi")
        .select("row.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, threshold: float, tile_nodes: int
):
    """Return each document's key, id, shingle count and cluster representative key (``leader``)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch = hyperminhash.sketch(col("text"), shingle_words)
    sketched = select_keyed_texts(docs, "doc_id").withColumn("sketch", sketch)
    with tidy_steps(docs.sparkSession) as persist_result:
        sketches = materialize(
            sketched.select(*DOCUMENT_KEY, "doc_id", "sketch.*"), "sketches"
        )
        distinct_sets = (
            sketches.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "registers")
            .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
        )
        sets = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
        )
        find_isolated = partial(
            _find_isolated_nodes, docs, sets, shingle_words, threshold
        )
        candidate_clusters = components_within_groups(
            _build_lsh_buckets(sets, Banding.for_threshold(threshold)),
            sets.select("node", "n_shingles", "registers"),
            partial(
                _make_sketch_comparator,
                lowest=hyperminhash.estimate_lower_bound(threshold),
            ),
            tile_nodes,
            find_isolated,
        )
        comparer = partial(
            _make_exact_comparator, shingle_words=shingle_words, threshold=threshold
        )
        verified = _verify_candidates(
            docs,
            sets.join(candidate_clusters, "node"),
            comparer,
            tile_nodes,
            find_isolated,
        )
        representatives = sets.join(verified, "node", "left").select(
            "digest", coalesce("leader", "first").alias("leader")
        )
        representative = coalesce("leader", struct(*DOCUMENT_KEY)).alias("leader")
        clustered = sketches.join(representatives, "digest", "left")
        return persist_result(
            clustered.select(*DOCUMENT_KEY, "doc_id", "n_shingles", representative),
            "groups",
        )


def _build_lsh_buckets(sets: DataFrame, banding: Banding) -> DataFrame:
    """Bucket nodes by LSH band, deduplicating buckets with identical members.

    Similar nodes share at least ``banding.shared`` bands, so each can skip its largest
    ``banding.shared - 1`` buckets and they still collide. This avoids skew from boilerplate.
    """
    members_hash = bit_xor(xxhash64("node"))
    bands = banding.explode(sets, "node")
    band_stats = bands.groupBy("band").agg(
        count("*").alias("size"), members_hash.alias("group")
    )
    groups_by_size = sort_array(collect_list(struct("size", "group")), asc=False)
    selected_groups = array_distinct(
        F.slice(groups_by_size, banding.shared, banding.count)["group"]
    )
    assignments = (
        bands.join(materialize(band_stats.where("size > 1"), "bands"), "band")
        .groupBy("node")
        .agg(selected_groups.alias("groups"))
        .select(explode("groups").alias("group"), "node", lit(1).alias("weight"))
    )
    buckets = materialize(assignments, "buckets")
    bucket_size = count("*").alias("group_weight")
    return with_group_aggregates(buckets, "group", bucket_size).where(
        "group_weight > 1"
    )


def _join_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``text`` onto the nodes by document key."""
    return materialize(
        select_keyed_texts(docs).dropDuplicates(DOCUMENT_KEY).join(nodes, DOCUMENT_KEY),
        "texts",
    )


def _find_isolated_nodes(
    docs: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: float,
    nodes: DataFrame,
) -> DataFrame:
    """Find nodes that share too few shingles with all others combined to reach the threshold.

    This runs in linear time and avoids pairwise comparison of pages built from the same template.
    """
    texts = _join_texts(
        docs, sets.join(nodes, "node").select("node", "n_shingles", "first.*")
    )
    emit_occurrences = partial(_emit_shingle_occurrences, shingle_words=shingle_words)
    n_shingles = col("n_shingles")
    shared_spans = repeats.find_spans(
        texts, emit_occurrences, repeats.sift_repeated, total(texts, n_shingles)
    )
    is_isolated = coalesce("windows", lit(0)) < floor(threshold * n_shingles)
    return (
        texts.join(shared_spans, DOCUMENT_KEY, "left").where(is_isolated).select("node")
    )


def _emit_shingle_occurrences(batch: pa.RecordBatch, shingle_words: int):
    hashes, offsets = hyperminhash.build_shingle_sets(batch["text"], shingle_words)
    rows = arrays.parent_indices(np.diff(offsets))
    positions = np.arange(len(hashes))
    spans = repeats.make_spans(batch, offsets, rows, positions, positions + 1)
    return repeats.NO_SPANS, repeats.make_occurrences(hashes, hashes, spans)


def _verify_candidates(
    docs: DataFrame,
    candidate_clusters: DataFrame,
    comparer: Comparer,
    tile_nodes: int,
    find_isolated: Loners,
) -> DataFrame:
    """Return the representative (``leader``) of each ``node`` with a verified edge in its cluster."""
    capacity = tile_nodes * _SHINGLES_PER_NODE
    weight = least(col("n_shingles") + _SHINGLES_PER_NODE, lit(capacity // 2))
    candidates = candidate_clusters.select(
        col("component").alias("group"), "node", weight.alias("weight"), "first.*"
    )
    members = _join_texts(docs, candidates)
    components = components_within_groups(
        with_group_aggregates(members, "group", F.sum("weight").alias("group_weight")),
        members.select("node", "text"),
        comparer,
        capacity,
        find_isolated,
    )
    representative = F.min(struct(*DOCUMENT_KEY)).alias("leader")
    labeled = with_group_aggregates(
        members.join(components, "node"), "component", representative
    )
    return labeled.select("node", "leader")


def _make_sketch_comparator(tile: pa.RecordBatch, lowest: float):
    registers = (
        arrays.flatten_bytes(tile["registers"])[0]
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    sizes = tile["n_shingles"].to_numpy()

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        args = registers[row], registers[candidates], sizes[row], sizes[candidates]
        return hyperminhash.estimate_jaccard(*args) >= lowest

    return is_linked


def _make_exact_comparator(tile: pa.RecordBatch, shingle_words: int, threshold: float):
    """Build an exact Jaccard predicate from bitmaps of the shingles shared within the tile."""
    hashes, offsets = hyperminhash.build_shingle_sets(tile["text"], shingle_words)
    sizes = np.diff(offsets)
    ratio = Fraction(threshold).limit_denominator()
    _, shingle_ids, doc_freq = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    bit_index = np.cumsum(doc_freq > 1, dtype=np.uint64)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(tile), np.count_nonzero(doc_freq > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (arrays.parent_indices(sizes)[is_shared], bit_index >> 6),
        1 << (bit_index & 63),
    )

    def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        return (
            overlap * ratio.denominator
            >= (sizes[row] + sizes[candidates] - overlap) * ratio.numerator
        )

    return is_linked
