"""Tests that the token counter's trie stays within its size limit on a single long text."""

import random
from string import ascii_lowercase

import pyarrow as pa

from flatledger.llm import token_counts
from flatledger.llm.token_counts import PrefixTrie, UnigramModel
from tests.llm.test_encoder_memory import measure_peak_bytes

# Synthetic vocabulary under which every word is a single pre-token.
PAIRS = {first + second: -1 for first in ascii_lowercase for second in ascii_lowercase}


def test_full_trie_is_reset_mid_text(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_NODES", 1000)
    rng, model = random.Random(0), UnigramModel(PAIRS)
    text = " ".join("".join(rng.choices(ascii_lowercase, k=20)) for _ in range(3000))
    assert measure_peak_bytes(model.count, pa.array([text])) < 40 * len(text)
    assert model.count(pa.array([text]))[0].tolist() == [3000 * 10 + 2999]


def test_long_pretoken_stays_within_memory_budget():
    trie = PrefixTrie(UnigramModel(PAIRS))
    pretoken = b"a" * 50_001
    assert measure_peak_bytes(trie.insert, pretoken) < 80 * len(pretoken)
    assert trie.tokens[trie.insert(pretoken)] == 25_001
