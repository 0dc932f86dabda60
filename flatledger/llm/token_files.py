"""Write a corpus as flat token id files for training, and read them back.

Dataset directory layout::

    data/NAME.ids   concatenated token ids of many documents, little-endian, 16 or 32 bits each
    data/NAME.idx   a header followed by two Elias-Fano sequences: the document start offsets plus
                    the final end offset, and the document ids relative to the first id
    manifest/       Parquet: each shard's name, place, n_docs, n_tokens and first_token

The index takes under two bytes per document, compared with sixteen for plain offset and id tables.
The manifest is written last, and only the shards it lists are part of the dataset.
"""

import json
import struct
from collections.abc import Iterable
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, octet_length, spark_partition_id
from tokenizers import Tokenizer

from flatledger.llm import arrays, files
from flatledger.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    valid_utf8_text,
)
from flatledger.llm.elias_fano import EliasFano
from flatledger.llm.pretokens import BYTE_ALPHABET, ByteLevelEncoder
from flatledger.llm.tasks import (
    Batches,
    chunk_ranges,
    map_batches,
    estimate_partition_count,
    iter_chunks,
    tidy_steps,
    total,
)
from flatledger.operators.ordering import with_running_total
from flatledger.sources.filesystem import glob
from flatledger.sources.scratch import materialize

TEXT_BYTES_PER_TASK = 2**29
_TOKENS_PER_READ = 2**20
# Header fields: magic bytes, bytes per token id, first document id and number of null document ids.
_MAGIC = b"TOKIDX01"
_HEADER = struct.Struct("<8sBqI")


class HuggingFaceEncoder(ByteLevelEncoder):
    """An encoder that calls the ``tokenizers`` library once per distinct pre-token."""

    def _load(self, spec: dict) -> None:
        self._model = Tokenizer.from_str(json.dumps(spec)).model

    def encode_pretoken(self, pretoken: bytes) -> list[int]:
        byte_level_text = pretoken.decode("latin-1").translate(BYTE_ALPHABET)
        return [token.id for token in self._model.tokenize(byte_level_text)]


class TokenShard:
    """A random-access reader for one shard's documents, given its path without the extension."""

    def __init__(self, path_prefix: str):
        self._location = path_prefix
        with files.open_random_access(f"{path_prefix}.idx") as index:
            magic, self._width, self._first_id, null_count = _HEADER.unpack(
                index.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path_prefix}.idx is not a token index")
            self.boundaries = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)
        self._with_id = len(self) - null_count

    def __len__(self) -> int:
        return self._doc_ids.count

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents at positions ``[start, stop)``."""
        ids = self._doc_ids.numbers(start, stop).view(np.int64) + self._first_id
        return pa.array(ids, mask=np.arange(start, stop) >= self._with_id)

    def tokens(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Fetch a document range in one read. Return its tokens and shard-relative offsets."""
        offsets = self.boundaries.numbers(start, stop + 1).view(np.int64)
        count = int(offsets[-1] - offsets[0])
        with files.open_random_access(f"{self._location}.ids") as stream:
            data = stream.read_at(count * self._width, int(offsets[0]) * self._width)
        return np.frombuffer(data, f"<u{self._width}", count), offsets


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: ByteLevelEncoder,
    end_id: int,
    shard_tokens: int = 2**28,
) -> None:
    """Tokenize each text, append ``end_id`` and write a new dataset sorted by ``doc_id``.

    Empty or null text is encoded as just ``end_id``. Rows with duplicate ids are all written in a
    deterministic order, and null ids sort last. Each task starts a new shard after about
    ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    if glob(spark, f"{path}/manifest"):
        raise FileExistsError(f"A dataset already exists in {path}")
    num_partitions = estimate_partition_count(
        spark, total(docs, octet_length(text_or_empty())), TEXT_BYTES_PER_TASK
    )
    sort_cols = ["unnamed", *DOCUMENT_KEY]
    sorted_docs = (
        select_keyed_texts(docs, "doc_id")
        .select(
            isnull("doc_id").alias("unnamed"),
            *DOCUMENT_KEY,
            valid_utf8_text().alias("text"),
        )
        # Salt with the source partition id so heavily duplicated rows can span partitions.
        .withColumn("source", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_cols, "source")
        .sortWithinPartitions(sort_cols)
    )
    write_fn = partial(
        _write_shards,
        folder=files.resolve_data_dir(spark, path),
        encoder=spark.sparkContext.broadcast(encoder),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    with tidy_steps(spark):
        shard_stats = map_batches(
            sorted_docs, write_fn, "name string, place long, n_docs long, n_tokens long"
        )
        shards = with_running_total(
            materialize(shard_stats, "shards"), "place", "n_tokens", "first_token"
        )
        manifest = shards.withColumn(
            "first_token", col("first_token") - col("n_tokens")
        )
        manifest.write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian 32-bit integers if ``as_bytes`` is set.
    """
    manifest = spark.read.parquet(f"{path}/manifest").select("name", "first_token")
    shards = manifest.repartitionByRange(max(manifest.count(), 1), "first_token")
    read_fn = partial(
        _read_shards, folder=files.resolve_data_dir(spark, path), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        shards, read_fn, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _write_shards(
    batches: Batches, folder: str, encoder, end_id: int, shard_tokens: int
):
    encoder = encoder.value
    byte_width = 2 if max(encoder.vocabulary_size - 1, end_id) < 2**16 else 4

    def encode_chunks() -> Iterable[tuple]:
        token_count = 0
        for batch in iter_chunks(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(f"<u{byte_width}"), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            shard_ids = (token_count + offsets[:-1]) // shard_tokens
            for start, count in zip(*arrays.runs(shard_ids)):
                bounds = offsets[start : start + count + 1]
                yield shard_ids[start], batch.slice(start, count), ids[
                    bounds[0] : bounds[-1]
                ], bounds
            token_count += len(ids)

    for shard_id, chunks in groupby(encode_chunks(), itemgetter(0)):
        name = files.unique_file_name(shard_id)
        doc_ids = []
        lengths = []
        null_count = 0
        with files.create(f"{folder}/{name}.ids") as stream:
            for _, batch, ids, bounds in chunks:
                stream.write(ids)
                doc_ids.append(batch["doc"].to_numpy().copy())
                lengths.append(np.diff(bounds))
                null_count += batch["unnamed"].true_count
        doc_ids = np.concatenate(doc_ids)
        boundaries = arrays.lengths_to_offsets(np.concatenate(lengths))
        with files.create(f"{folder}/{name}.idx") as stream:
            stream.write(_HEADER.pack(_MAGIC, byte_width, doc_ids[0], null_count))
            stream.write(EliasFano.encode(boundaries).to_bytes())
            stream.write(EliasFano.encode(doc_ids - doc_ids[0]).to_bytes())
        sort_key = TaskContext.get().partitionId() << 32 | shard_id
        shard = {
            "name": name,
            "place": sort_key,
            "n_docs": len(doc_ids),
            "n_tokens": boundaries[-1],
        }
        yield pa.RecordBatch.from_pylist([shard])


def _read_shards(batches: Batches, folder: str, as_bytes: bool) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(f"{folder}/{manifest_row['name']}")
        lengths = np.diff(shard.boundaries.numbers(0, len(shard) + 1))
        for start, count in chunk_ranges(lengths, _TOKENS_PER_READ):
            tokens, boundaries = shard.tokens(start, start + count)
            ids = tokens.astype("<i4")
            offsets = boundaries - boundaries[0]
            packed_ids = arrays.to_string_array(ids, 4 * offsets, pa.binary())
            columns = {
                "doc_id": shard.doc_ids(start, start + count),
                "start": boundaries[:-1] + manifest_row["first_token"],
                "n_tokens": np.diff(offsets),
                "ids": packed_ids if as_bytes else arrays.to_list_array(ids, offsets),
            }
            yield pa.record_batch(columns)
