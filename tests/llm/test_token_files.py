"""Token files round-trip documents in order, using an index of a few bits per document."""

import io
import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatledger.llm import queries
from flatledger.llm.elias_fano import EliasFano
from flatledger.llm.inputs import BYTE_PAIR_FILE
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.llm.token_files import (
    HuggingFaceEncoder,
    TokenShard,
    read_token_files,
    write_token_files,
)
from tests import support
from tests.llm.corpora import make_edge_case_documents, make_documents_df, make_text
from tests.support import assert_same_rows, read_table, rows, collect_tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def encoder():
    return HuggingFaceEncoder(resolve_tokenizer_path(BYTE_PAIR_FILE))


def round_trip_elias_fano(values):
    return EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trips_sorted_integers(values):
    assert round_trip_elias_fano(values).numbers(0, len(values)).tolist() == values


def test_elias_fano_supports_range_reads_in_near_optimal_space():
    rng = np.random.default_rng(0)
    values = np.cumsum(rng.lognormal(6, 1.5, 20_000).astype(np.int64))
    sequence = round_trip_elias_fano(values)
    for start in [0, 255, 256, 19_700, *rng.integers(19_700, size=200).tolist()]:
        for count in (1, 2, 300):
            assert (
                sequence.numbers(start, start + count) == values[start : start + count]
            ).all()
    bits_per_value = 8 * len(sequence.to_bytes()) / len(values)
    assert bits_per_value < 2.2 + math.log2(values[-1] / len(values))


def test_elias_fano_rejects_unsorted_input_and_out_of_range_reads():
    with pytest.raises(ValueError):
        round_trip_elias_fano([2, 1])
    with pytest.raises(IndexError):
        round_trip_elias_fano([]).numbers(0, 1)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_cases_round_trip_in_doc_id_order(
    spark, library, encoder, tmp_path, end_id
):
    corpus = make_edge_case_documents()
    path = str(tmp_path / "with space")
    write_token_files(make_documents_df(spark, corpus[::-1]), path, encoder, end_id)
    actual = rows(read_token_files(spark, path).orderBy("start"))

    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in actual],
        [
            {"doc_id": doc_id, "ids": library.encode(text or "").ids + [end_id]}
            for doc_id, text in corpus
        ],
    )
    doc_ids = sorted(doc_id for doc_id, _ in corpus if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [*doc_ids, None, None]
    end_offsets = np.cumsum([len(row["ids"]) for row in actual])
    assert [row["start"] + row["n_tokens"] for row in actual] == end_offsets.tolist()


def test_shards_support_random_access_and_orphaned_files_are_ignored(
    spark, library, encoder, tmp_path
):
    corpus = [(i, make_text(i, 80)) for i in range(12)]
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            make_documents_df(spark, corpus),
            str(tmp_path),
            encoder,
            0,
            shard_tokens=1000,
        )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "data" / "000000-0000-lost.ids").write_bytes(b"half a file")

    shards = rows(spark.read.parquet(f"{tmp_path}/manifest").orderBy("place"))
    assert len(shards) > 2 and read_token_files(spark, str(tmp_path)).count() == 12
    second_shard = TokenShard(f"{tmp_path}/data/{shards[1]['name']}")
    doc_id = shards[0]["n_docs"] + 1
    assert second_shard.doc_ids(1, 2).to_pylist() == [doc_id]
    assert (
        library.decode(second_shard.tokens(1, 2)[0][:-1].tolist()) == corpus[doc_id][1]
    )


def test_empty_dataset_can_be_read_but_not_overwritten(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(make_documents_df(spark, []), str(tmp_path), encoder, 0)


def test_query_offsets_and_checksums_match_reference_tokenizer(
    spark, library, small_dir
):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_tuples(read_table(small_dir, "documents"), "doc_id", "text")
    ):
        ids = np.array(library.encode(text).ids + [0], "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, small_dir), expected)
