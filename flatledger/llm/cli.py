"""CLI with one subcommand per operator. Each reads a stored table and writes a new directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatledger.llm import bpe, decontamination, near_duplicates, search, toxicity, warc
from flatledger.llm.repeated_bytes import remove_repeated_bytes
from flatledger.llm.repeated_words import remove_repeated_words
from flatledger.llm.token_counts import UnigramModel, count_tokens
from flatledger.llm.token_files import write_token_files
from flatledger.sources.filesystem import glob
from flatledger.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"flatledger.llm {args.command}").getOrCreate()
    if glob(spark, args.output):
        raise SystemExit(f"{args.output} exists already.")
    with scratch_scope():
        if (result_df := args.job(spark, args)) is not None:
            result_df.write.parquet(args.output)


def _toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents for toxicity using a model trained on labelled documents."""
    docs = spark.read.parquet(args.input)
    labelled_docs = spark.read.parquet(args.labelled) if args.labelled else docs
    model = toxicity.train_toxicity(labelled_docs, spark.read.parquet(args.labels))
    if args.drop:
        return toxicity.drop_toxic(docs, model, args.threshold)
    return toxicity.score_toxicity(docs, model)


def _near_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster near-duplicate documents."""
    find = near_duplicates.find_near_duplicates
    drop = near_duplicates.drop_near_duplicates
    operator = drop if args.drop else find
    return operator(spark.read.parquet(args.input), args.shingle_words, args.threshold)


def _contamination(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find documents contaminated with benchmark items."""
    items = spark.read.parquet(args.benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = decontamination.with_last_sentence_as_answer(items)
    find = decontamination.find_contamination
    drop = decontamination.drop_contaminated
    operator = drop if args.drop else find
    return operator(spark.read.parquet(args.input), items)


def _repeated_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove all occurrences of word sequences repeated in the corpus."""
    return remove_repeated_words(spark.read.parquet(args.input), args.window)


def _repeated_bytes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate byte sequences repeated in the corpus, keeping the first occurrence."""
    return remove_repeated_bytes(spark.read.parquet(args.input), args.length)


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the token ids of each document."""
    return bpe.encode_documents(
        spark.read.parquet(args.input), bpe.BytePairCodec(args.tokenizer)
    )


def _decode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the text decoded from each row's token ids."""
    return bpe.decode_documents(
        spark.read.parquet(args.input), bpe.BytePairCodec(args.tokenizer)
    )


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's tokens using a unigram model."""
    return count_tokens(
        spark.read.parquet(args.input), UnigramModel.from_sentencepiece(args.model)
    )


def _token_files(spark: SparkSession, args: Namespace) -> None:
    """Write documents as flat files of token ids for training."""
    codec = bpe.BytePairCodec(args.tokenizer)
    write_token_files(spark.read.parquet(args.input), args.output, codec, args.end_id)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as a collection of indexed WARC archives."""
    warc.write_archives(
        spark.read.parquet(args.input), args.output, args.min_revisit_bytes
    )


def _unarchive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch pages from a collection of archives, reading only the records that are needed."""
    return warc.read_pages(
        warc.read_index(spark, args.input).where(args.where), args.input
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query."""
    vector = search.quantize("embedding", args.scale).alias("vector")
    queries = spark.read.parquet(args.queries).select("query_id", vector)
    candidates = spark.read.parquet(args.input).select("vec_id", vector)
    return search.top_inner_products(queries, candidates, args.k, args.exclude_own)


def _build_parser() -> ArgumentParser:
    drop_parser = ArgumentParser(add_help=False)
    drop_parser.add_argument(
        "--drop", action="store_true", help="write only the documents that stay"
    )

    tokenizer_parser = ArgumentParser(add_help=False)
    tokenizer_parser.add_argument(
        "--tokenizer", required=True, help="a byte-level BPE file, as JSON"
    )

    parser = ArgumentParser(
        "flatledger.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "input", help="Parquet files, or for unarchive a collection"
        )
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_arg = add_command("toxicity", _toxicity, drop_parser)
    add_arg("--labels", required=True, help="Parquet files of doc_id and toxic")
    add_arg("--labelled", help="the documents that the labels are of, if not the input")
    add_arg(
        "--threshold",
        type=float,
        default=toxicity.THRESHOLD,
        help="the lowest score dropped",
    )

    add_arg = add_command("near-duplicates", _near_duplicates, drop_parser)
    add_arg("--shingle-words", type=int, default=5)
    add_arg(
        "--threshold",
        type=float,
        default=0.8,
        help="the lowest similarity of near copies",
    )

    add_arg = add_command("contamination", _contamination, drop_parser)
    add_arg(
        "--benchmark",
        required=True,
        help="Parquet files of item_id, and question, answer or text",
    )

    add_command("repeated-words", _repeated_words)(
        "--window", type=int, default=35, help="in words"
    )
    add_command("repeated-bytes", _repeated_bytes)(
        "--length", type=int, default=100, help="in bytes"
    )

    add_command("encode", _encode, tokenizer_parser)
    add_command("decode", _decode, tokenizer_parser)
    add_command("count-tokens", _count_tokens)(
        "--model", required=True, help="a SentencePiece file"
    )

    add_arg = add_command("token-files", _token_files, tokenizer_parser)
    add_arg(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )

    add_arg = add_command("archive", _archive)
    add_arg(
        "--min-revisit-bytes",
        type=int,
        default=0,
        help="smaller copies are stored in full",
    )

    add_arg = add_command("unarchive", _unarchive)
    add_arg("--where", default="true", help="a SQL condition on the index, e.g. on url")

    add_arg = add_command("search", _search)
    add_arg("--queries", required=True, help="Parquet files of query_id and embedding")
    add_arg("-k", type=int, default=10, help="results per query")
    add_arg(
        "--scale",
        type=int,
        default=1024,
        help="components are multiplied by it and rounded down",
    )
    add_arg(
        "--exclude-own",
        action="store_true",
        help="a query skips the vec_id that equals its id",
    )
    return parser
