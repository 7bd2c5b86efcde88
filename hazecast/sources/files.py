"""Utilities for small files and working directories on any Hadoop-compatible file system."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_MOVES = 16


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host. Unlike `to_uri`, this does not percent-encode."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a URI with the scheme and host Spark resolves it to, for libraries with different defaults."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, fetched from the JVM as one string to avoid per-entry Py4J round trips."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    paths = _get_hadoop_class(spark, "FileUtil").stat2Paths(fs.listStatus(hadoop_path))
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [posixpath.basename(path) for path in joined_paths.split("\0") if path]


def find_first_existing(
    spark: SparkSession, paths: Sequence[str], description: str
) -> str:
    """Return the first path that exists. If none does, raise `FileNotFoundError` with `description` in the message."""
    for path in paths:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"{description} not found at: {', '.join(paths)}")


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists, otherwise raise `FileNotFoundError`. See `find_first_existing`."""
    return find_first_existing(spark, [path], description)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def _move(spark: SparkSession, src: str, dst: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, src)
    if not fs.rename(hadoop_path, _get_hadoop_class(spark, "Path")(dst)):
        raise OSError(f"could not move {src} to {dst}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file by renaming a temp file, so an interruption never leaves a partial write."""
    parent_dir, filename = posixpath.split(path)
    fs, temp_path = _resolve_filesystem(
        spark, posixpath.join(parent_dir, f".{filename}-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, _get_hadoop_class(spark, "Path")(path), options)


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, require_path(spark, path, "JSON document")))


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    write_text(spark, path, json.dumps(document, indent=indent))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    shared_dir = tempfile.mkdtemp(prefix="hazecast-")
    spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def _create_unique_dir(spark: SparkSession, parent_dir: str | None, label: str):
    path = f"{parent_dir or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    return path, fs, hadoop_path


def create_session_dir(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the shared directory that is deleted when the application exits."""
    path, fs, hadoop_path = _create_unique_dir(spark, None, label)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temp_working_dir(
    spark: SparkSession, label: str, parent_dir: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory that is deleted on success and kept for recovery on failure."""
    path, fs, hadoop_path = _create_unique_dir(spark, parent_dir, label)
    yield path
    fs.delete(hadoop_path, True)


@contextmanager
def atomic_append(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to a subdirectory of `folder` once the write succeeds.

    Readers never see a partial append. Appending in place would also share a temporary directory with earlier
    interrupted writes and commit their orphaned files.
    """
    with temp_working_dir(spark, "append", f"{folder}/_incoming") as staging_dir:
        yield f"{staging_dir}/files"
        _move(
            spark, f"{staging_dir}/files", f"{folder}/{posixpath.basename(staging_dir)}"
        )


def swap_in(spark: SparkSession, source: str, target: str, backup_dir: str) -> None:
    """Move the non-hidden subdirectories of `source` into `target`, first moving any they replace to `backup_dir`.

    Can be resumed after an interruption. Moves run concurrently because each blocks on the file system and, on an
    object store, on a copy.
    """
    path_cls, (fs, backup_path) = _get_hadoop_class(spark, "Path"), _resolve_filesystem(
        spark, backup_dir
    )
    existing_names = set(list_dir(spark, target))
    source_names = [
        name for name in list_dir(spark, source) if not name.startswith(("_", "."))
    ]
    if existing_names.intersection(source_names):
        fs.mkdirs(backup_path)

    def swap_subdir(name: str) -> None:
        for src, dst in [(target, backup_dir)] * (name in existing_names) + [
            (source, target)
        ]:
            if not fs.rename(path_cls(src, name), path_cls(dst, name)):
                raise OSError(f"could not move {name} from {src} to {dst}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(swap_subdir, source_names))


def write_table(rows: DataFrame, path: str, file_format: str, **options) -> None:
    """Write a table, replacing any existing table of the same format without deleting its data.

    The existing table stays readable until the new one is fully written, then moves to a sibling `_replaced` directory.
    A failed write leaves it intact, and an interruption between the two moves leaves no table rather than a partial one.
    """
    spark = rows.sparkSession
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not (fs.exists(hadoop_path) and list_dir(spark, path)):
        rows.write.save(path, file_format, mode="append", **options)
        return
    num_visible, num_part_files = (
        count_glob_matches(spark, f"{path}/{pattern}")
        for pattern in ("[^_.]*", f"part-*.{file_format}")
    )
    if is_file(spark, path) or num_visible > num_part_files:
        raise FileExistsError(
            f"{path} holds something other than a {file_format} table"
        )

    parent_dir = fs.makeQualified(hadoop_path).getParent().toString()
    with temp_working_dir(spark, "_draft", parent_dir) as staging_dir:
        rows.write.save(f"{staging_dir}/table", file_format, **options)
        make_dir(spark, f"{parent_dir}/_replaced")
        _move(
            spark,
            path,
            f"{parent_dir}/_replaced/{hadoop_path.getName()}-{uuid.uuid4().hex}",
        )
        _move(spark, f"{staging_dir}/table", path)


def stage(rows: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Write `rows` to shared storage and read them back, to truncate the lineage and tolerate executor loss."""
    spark = rows.sparkSession
    path = path or f"{create_session_dir(spark, 'stage')}/rows"
    write_table(rows, path, "parquet", **options)
    return spark.read.schema(rows.schema).parquet(path)
