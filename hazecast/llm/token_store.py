"""Storage for a tokenized corpus as flat binary files, with Elias-Fano encoded document boundaries.

    shards/NAME.bin   concatenated little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise
    shards/NAME.idx   a header, followed by the document boundaries and document ids as two Elias-Fano sequences
    manifest/         a Parquet table with one row per shard: name, n_docs, n_tokens, first_doc and first_token

A trainer can memory-map a `.bin` file directly. Tasks write the shards under names unique to each attempt, and Spark
commits the manifest, so files from failed or duplicate task attempts never become part of a store.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm import arrays, frames, tokenization
from hazecast.llm.elias_fano import EliasFano
from hazecast.sources import files

SHARD_TOKENS = 1 << 28
SHARD_DOCS = 1 << 20
_TOKENS_PER_READ = 1 << 20
_MAGIC = b"HZTOKEN1"
# Header fields: magic bytes, bytes per token id, number of leading documents with a null id, first non-null id.
_HEADER = "<8sBIq"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Shard:
    """Random-access reader for one shard, identified by its URI without the file extension."""

    def __init__(self, uri: str):
        self._system, self._path = _resolve_filesystem(uri)
        with self._system.open_input_stream(f"{self._path}.idx") as stream:
            index = io.BytesIO(stream.read())
        header = index.read(struct.calcsize(_HEADER))
        magic, self._id_bytes, self._n_unnamed, self._first_id = struct.unpack(
            _HEADER, header
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not the index of a token shard")
        self._boundaries = EliasFano.read(index)
        self._id_steps = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the starting token offsets of documents [`start`, `stop`), followed by the end offset of the last."""
        return self._boundaries.values(start, stop + 1).view(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        id_offsets = self._id_steps.values(
            max(start - self._n_unnamed, 0), max(stop - self._n_unnamed, 0)
        )
        non_null_ids = pa.array(id_offsets.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the tokens of documents [`start`, `stop`) with a single range read."""
        start_byte, end_byte = (
            int(self.bounds(doc_index, doc_index)[0]) * self._id_bytes
            for doc_index in (start, stop)
        )
        with self._system.open_input_file(f"{self._path}.bin") as file:
            content = file.read_at(end_byte - start_byte, start_byte)
        if len(content) != end_byte - start_byte:
            raise OSError(f"{self._path}.bin is shorter than its index says")
        return np.frombuffer(content, f"<u{self._id_bytes}")


def _encode_index(doc_ids: pa.Array, lengths: np.ndarray, id_bytes: int) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    sequences = (
        arrays.lengths_to_offsets(lengths),
        (non_null_ids - first_id).view(np.uint64),
    )
    header = struct.pack(_HEADER, _MAGIC, id_bytes, doc_ids.null_count, first_id)
    return header + b"".join(
        EliasFano.encode(sequence).to_bytes() for sequence in sequences
    )


def _write_shard(
    uri: str, encoded: Iterator[tuple], id_bytes: int, shard_tokens: int
) -> dict[str, int]:
    """Stream encoded documents into a shard until it is full or the input is exhausted."""
    filesystem, path = _resolve_filesystem(uri)
    doc_ids, lengths, n_docs, n_tokens = [], [], 0, 0
    with filesystem.open_output_stream(f"{path}.bin") as stream:
        for ids, tokens, offsets in encoded:
            stream.write(tokens.astype(f"<u{id_bytes}"))
            doc_ids.append(
                pa.concat_arrays([ids])
            )  # Copy so that the batch's texts can be freed.
            lengths.append(np.diff(offsets))
            n_docs, n_tokens = n_docs + len(ids), n_tokens + len(tokens)
            if n_docs >= SHARD_DOCS or n_tokens >= shard_tokens:
                break
    with filesystem.open_output_stream(f"{path}.idx") as stream:
        stream.write(
            _encode_index(pa.concat_arrays(doc_ids), np.concatenate(lengths), id_bytes)
        )
    return {"n_docs": n_docs, "n_tokens": n_tokens}


def write(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize every row, append `end_id`, and write the result to a new store in ascending order of id.

    A null or empty text is stored as just `end_id`. Null ids sort first, ties are ordered by text, and duplicate rows
    are preserved. Empty input produces a store with no shards. `path` must be accessible from all executors through
    both Hadoop and Arrow, and must not already contain a store. Other columns are not stored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds a token store")
    files.make_dir(spark, f"{path}/shards")
    shards_uri = files.to_uri(spark, f"{path}/shards")
    encoder = tokenization.Encoder(spark, tokenizer_file, end_id)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = chain.from_iterable(map(encoder.encode, batches))
        for shard_index, first_chunk in enumerate(encoded):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{shards_uri}/{name}",
                chain([first_chunk], encoded),
                id_bytes,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    rows = docs.select(
        F.col("doc_id").cast("long"), tokenization.sanitize_text("text").alias("text")
    )
    # Range partitioning samples the keys, so include only a prefix of the text to keep the sample small.
    partition_keys = [F.col("doc_id"), F.left("text", F.lit(16))]
    sorted_rows = rows.repartitionByRange(*partition_keys).sortWithinPartitions(
        "doc_id", "text"
    )
    shards = frames.stage(
        sorted_rows.mapInArrow(write_shards, "name string, n_docs long, n_tokens long")
    )
    prefix_sum_columns = {
        "first_doc": F.col("n_docs"),
        "first_token": F.col("n_tokens"),
    }
    frames.with_exclusive_prefix_sums(
        shards, ["name"], prefix_sum_columns
    ).write.parquet(f"{path}/manifest")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `position`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Each shard is read by one task, a few megabytes at a time.
    """
    shards_uri = files.to_uri(spark, f"{path}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(f"{shards_uri}/{entry['name']}")
            for start, stop in arrays.chunk_ranges(
                shard.bounds(0, len(shard)), _TOKENS_PER_READ
            ):
                offsets = shard.bounds(start, stop)
                tokens = shard.tokens(start, stop).astype(tokenization.ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "position": entry["first_doc"] + np.arange(start, stop),
                        "start": entry["first_token"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": arrays.to_binary(tokens, offsets - offsets[0]),
                    }
                )

    manifest = spark.read.parquet(
        files.require_path(spark, f"{path}/manifest", "token store")
    )
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "name")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, position long, start long, n_tokens long, ids binary"
    )
