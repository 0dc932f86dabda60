"""Encoding matches the tokenizers library, and token counts match full-text segmentation."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from flatledger.llm import arrays, pretokens, queries, token_counts
from flatledger.llm.bpe import BytePairCodec, decode_documents, encode_documents
from flatledger.llm.inputs import BYTE_PAIR_FILE, SENTENCEPIECE_FILE
from flatledger.llm.pretokens import find_pretoken_boundaries, resolve_tokenizer_path
from flatledger.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from flatledger.llm.token_files import HuggingFaceEncoder
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents, make_documents_df, make_text
from tests.support import assert_same_rows, read_table, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"'''  \n\t\x1c\x85\u00a0\u3000\0stmdrelvS1²!é한😀",
    *("'s", "'ll", "'re", "<|endoftext|>", "<|end", "oftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join) | st.text()
)
# Synthetic vocabulary with tied scores and overlapping pieces.
PIECES = {
    "a": -2,
    "b": -3,
    "ab": -5,
    "ba": -4,
    "aab": -6,
    " ": -2,
    " a": -3,
    "é": -4,
    "bxé": -9,
}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module", params=[BytePairCodec, HuggingFaceEncoder])
def encoder(request):
    return request.param(resolve_tokenizer_path(BYTE_PAIR_FILE))


def encode_texts(encoder, texts):
    return arrays.to_list_array(
        *encoder.encode(pa.array(texts, pa.string()))
    ).to_pylist()


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert encode_texts(encoder, texts) == [library.encode(text).ids for text in texts]


def test_unicode_pretokenization_matches_reference_tokenizer(library):
    code_points = [*range(0xD800), *range(0xE000, 0x33000), *range(0xE0000, 0xE0200)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    boundaries = find_pretoken_boundaries(
        *arrays.flatten_bytes(pa.array([text])), whole=()
    )
    expected = [len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [stop - start for start, stop in pairwise(boundaries)] == expected


def test_large_pretoken_and_full_cache_do_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(pretokens, "MEMO_SLOTS", 50)
    fresh_codec = BytePairCodec(resolve_tokenizer_path(BYTE_PAIR_FILE))
    texts = ["ab" * 100_000, make_text(1, 900)]
    for _ in range(2):
        assert encode_texts(fresh_codec, texts) == [
            library.encode(text).ids for text in texts
        ]


def test_edge_cases_round_trip_exactly(spark, library, codec):
    corpus = make_edge_case_documents()
    encoded_df = encode_documents(make_documents_df(spark, corpus), codec).drop("text")
    expected = [
        {"doc_id": doc_id, "text": text or "", "ids": ids, "n_tokens": len(ids)}
        for doc_id, text in corpus
        for ids in [library.encode(text or "").ids]
    ]
    assert_same_rows(decode_documents(encoded_df, codec), expected)


def test_decoding_malformed_and_unknown_ids_matches_reference_tokenizer(
    spark, library, codec
):
    emoji_ids = library.encode("😀").ids
    id_sequences = [
        emoji_ids[:1],
        emoji_ids[1:] + [64],
        [50256, 64],
        [64, 99_999, 65],
        [],
    ]
    corpus = [*enumerate(id_sequences), (5, None), (6, [None, -1, 64])]
    decoded_df = decode_documents(
        make_documents_df(spark, corpus, "doc_id long, ids array<long>"), codec
    )
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ] + ["", "a"]
    assert [
        text for (text,) in collect_tuples(decoded_df.orderBy("doc_id"), "text")
    ] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_query_hashes_match_reference_tokenizer(spark, library, small_dir):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids, False).encode()).hexdigest(),
        }
        for doc_id, text in collect_tuples(
            read_table(small_dir, "documents"), "doc_id", "text"
        )
        for ids in [library.encode(text).ids]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aab éx😀", max_size=20), max_size=8))
def test_token_counts_match_full_text_segmentation(texts):
    counts, scores = UnigramModel(PIECES).count(pa.array(texts, pa.string()))
    assert list(zip(scores, counts)) == [
        brute_force.score_best_segmentation(text, PIECES) for text in texts
    ]


def test_shared_prefix_is_computed_once():
    trie = PrefixTrie(UnigramModel(PIECES))
    end_nodes = [
        trie.insert(pretoken) for pretoken in (b"aaba", b"aabb", b"aab", b"aaba")
    ]
    assert len(trie) == 6 and [trie.tokens[node] for node in end_nodes] == [2, 2, 1, 2]


def test_trie_reset_does_not_affect_token_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_NODES", 3)
    model = UnigramModel(PIECES)
    texts = pa.array(["aabab abba"])
    assert model.count(texts) == model.count(texts)


def test_edge_case_token_counts_match_brute_force(spark):
    corpus = make_edge_case_documents() + [(80, "a▁ab")]
    expected = []
    for doc_id, text in corpus:
        score, n_tokens = brute_force.score_best_segmentation(
            f" {text}".replace("▁", " ") if text else "", PIECES
        )
        expected.append(
            {"doc_id": doc_id, "n_tokens": n_tokens, "log_probability": score}
        )
    counts_df = count_tokens(make_documents_df(spark, corpus), UnigramModel(PIECES))
    assert_same_rows(counts_df.drop("text"), expected)


def test_count_query_matches_reference_unigram_model(spark, small_dir):
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    pieces = [(piece.decode(), score / 2**20) for piece, score in model.scores.items()]
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference_model = Unigram([("<unk>", 0.0), *byte_fallbacks, *pieces], 0, True)
    corpus = collect_tuples(read_table(small_dir, "documents"), "doc_id", "text")
    counts = collect_tuples(
        queries.unigram_token_counts(spark, small_dir), "doc_id", "n_tokens"
    )
    assert dict(counts) == {
        doc_id: len(reference_model.tokenize(f" {text}")) for doc_id, text in corpus
    }
