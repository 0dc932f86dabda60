"""Queries that run each corpus operator on a full table and return per-row counts and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from flatledger.llm import inputs, warc
from flatledger.llm.bpe import BytePairCodec, encode_documents
from flatledger.llm.decontamination import find_contamination
from flatledger.llm.near_duplicates import find_near_duplicates
from flatledger.llm.pretokens import resolve_tokenizer_path
from flatledger.llm.repeated_bytes import remove_repeated_bytes
from flatledger.llm.repeated_words import remove_repeated_words
from flatledger.llm.search import quantize, top_inner_products
from flatledger.llm.token_counts import UnigramModel, count_tokens
from flatledger.llm.token_files import (
    HuggingFaceEncoder,
    read_token_files,
    write_token_files,
)
from flatledger.llm.toxicity import THRESHOLD, score_toxicity
from flatledger.sources.scratch import create_scratch_dir


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_documents(spark, data_dir).select("doc_id", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence and summarize each document's remaining text."""
    deduplicated = remove_repeated_words(
        _read_texts(spark, data_dir), window=35, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each one leaks."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), inputs.read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read the records back."""
    path = create_scratch_dir(spark, "archives")
    warc.write_archives(
        inputs.read_table(spark, data_dir, "pages"), path, min_revisit_bytes=0
    )
    records = warc.read_records(warc.read_index(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    path = create_scratch_dir(spark, "tokens")
    encoder = HuggingFaceEncoder(resolve_tokenizer_path(inputs.BYTE_PAIR_FILE))
    write_token_files(
        inputs.read_table(spark, data_dir, "documents"), path, encoder, end_id=0
    )
    tokenized = read_token_files(spark, path, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and summarize each document."""
    deduplicated = remove_repeated_bytes(
        _read_texts(spark, data_dir), length=100, whole_characters=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a word-trigram Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.85
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and of the decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(inputs.BYTE_PAIR_FILE))
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return encode_documents(_read_texts(spark, data_dir), codec, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), inputs.train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        inputs.is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id divisible by 100."""
    embeddings = inputs.read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    queries = vectors.where(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k=10)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count and log-probability of each document's most likely segmentation."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(inputs.SENTENCEPIECE_FILE)
    )
    return count_tokens(_read_texts(spark, data_dir), model).drop("text")
