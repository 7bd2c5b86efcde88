"""Byte-range file reads inside tasks, which Spark's built-in readers do not support.

Files are listed by Spark but opened through Arrow file systems, so the storage must also be accessible to Arrow:
a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import re
import shutil
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources import files

FILE_PATH_COL = "_metadata.file_path"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"
_COPY_BUFFER_BYTES = 1 << 22


def list_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return the `file`, `size` and `modified_at` of each file Spark would read from `path`, without opening any."""
    files_df = spark.read.format("binaryFile").options(**options).load(path)
    return files_df.selectExpr(
        f"{FILE_PATH_COL} AS file", "length AS size", "modificationTime AS modified_at"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _unpack(uri: str, target: str) -> int:
    """Stream-decompress `uri` to `target` and return the uncompressed size in bytes."""
    (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
        uri
    ), _resolve_filesystem(target)
    with source_fs.open_input_stream(
        source_path
    ) as reader, target_fs.open_output_stream(target_path) as writer:
        shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
        return writer.tell()


def make_seekable(files_df: DataFrame) -> DataFrame:
    """Add a seekable `source` URI to each row of `list_files` output, with `size` set to the size of that source.

    Gzip, bzip2 and Zstandard files are not seekable, so tasks decompress them into the shared directory. Each task
    attempt writes to a unique name, so partial output from a lost executor is never used.
    """
    spark = files_df.sparkSession
    is_compressed = F.col("file").rlike(_COMPRESSED_SUFFIX_PATTERN)
    uncompressed_df = files_df.where(~is_compressed).selectExpr(
        "file", "modified_at", "size", "file AS source"
    )
    compressed_df = files_df.where(is_compressed).select("file", "modified_at")
    if not (num_compressed := compressed_df.count()):
        return uncompressed_df
    output_dir = files.to_uri(spark, files.create_session_dir(spark, "unpacked"))

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_uris = [
                f"{output_dir}/{uuid.uuid4().hex}" for _ in range(batch.num_rows)
            ]
            sizes = pa.array(
                map(_unpack, batch["file"].to_pylist(), output_uris), pa.int64()
            )
            yield batch.append_column("size", sizes).append_column(
                "source", pa.array(output_uris, pa.string())
            )

    repartitioned_df = compressed_df.repartition(
        min(num_compressed, 4 * spark.sparkContext.defaultParallelism)
    )
    return uncompressed_df.union(
        files.stage(
            repartitioned_df.mapInArrow(decompress_files, uncompressed_df.schema)
        ).where("size > 0")
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def head(uri: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` bytes of a file, decompressing it if its extension indicates compression."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path) as stream:
        return stream.read(num_bytes)
