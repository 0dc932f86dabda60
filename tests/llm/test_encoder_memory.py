"""Peak memory for encoding one long pretoken stays within a fixed multiple of its size."""

import tracemalloc

from flatledger.llm.bpe import BytePairCodec
from flatledger.llm.inputs import BYTE_PAIR_FILE
from flatledger.llm.pretokens import resolve_tokenizer_path


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_large_pretoken_uses_bounded_memory():
    codec = BytePairCodec(resolve_tokenizer_path(BYTE_PAIR_FILE))
    pretoken = b"a" * 50_000
    assert measure_peak_bytes(codec.encode_pretoken, pretoken) < 80 * len(pretoken)
