"""Write, hash and list data lake objects on the executors.

Spark's writers choose their own file names and its readers skip empty files, so objects that must
keep an exact key and exact bytes go through Arrow's file systems inside Spark tasks. Object store
credentials come from each executor's environment.
"""

import errno
import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.numbers import bytes_to_kb
from rosterlake.storage.folders import Folder

CHUNK_BYTES = 8 * 1024 * 1024
ENTRIES_PER_BATCH = 10_000
# Requests for small objects are latency-bound, so each task runs several concurrently.
REQUESTS_PER_TASK = 8

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Stores with a flat namespace, where an object becomes visible only once its upload completes.
_OBJECT_STORES = ("s3", "gs", "gcs")
# File system error codes for a key that is too long or has a file/directory conflict along its path.
_INVALID_KEY_ERRNOS = (errno.ENAMETOOLONG, errno.EISDIR, errno.ENOTDIR, errno.EEXIST)
# Matches marker, checksum and temporary files, and the folders that contain only those.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|.*_\$folder\$|\..*\.crc|\.[0-9a-f]{32}\.partial",
    re.DOTALL,
)

Batches = Iterator[pa.RecordBatch]


def is_valid_key(key: Column) -> Column:
    """Check whether a key is a normalized relative path inside the root. Length limits are left to the store."""
    return F.forall(
        F.split(key, "/"), lambda part: ~part.isin("", ".", "..") & ~part.contains("\0")
    )


def is_visible_to_spark(key: Column) -> Column:
    """Check whether Spark's readers see the object; they skip names that begin with a dot or an underscore."""
    return ~key.rlike(r"(\A|/)(\.|_(?![^/]*=))")


def has_hierarchical_namespace(spark: SparkSession, root: str) -> bool:
    """Check whether the store has real directories, so that one key cannot also be the parent of another."""
    scheme = Folder(spark, root).uri.partition(":")[0]
    return _ARROW_SCHEMES.get(scheme, scheme) not in _OBJECT_STORES


def put_objects(files: DataFrame, root: str, skip_refused: bool = False) -> int:
    """Write each row to `root/object_key`, overwriting any existing object, and return the number written.

    The payload is the `content` column (text is encoded as UTF-8) or, without that column, is streamed
    from the file at `source_uri`. Keys must be unique. A key that the store rejects fails the job
    unless `skip_refused` is set. Writes are idempotent, so tasks can safely be retried after
    executor loss.
    """
    source = (
        F.col("content").cast("binary")
        if "content" in files.columns
        else F.col("source_uri")
    )
    write_partition = partial(
        _put_object_batches, Folder(files.sparkSession, root).uri, skip_refused
    )
    counts_df = files.select("object_key", source.alias("source")).mapInArrow(
        write_partition, "n long"
    )
    return sum(n for (n,) in counts_df.collect())


def describe_objects(keys: DataFrame, root: str) -> DataFrame:
    """Add the `size_bytes` and `sha256` of the object at each `object_key`, or nulls if it does not exist."""
    describe_partition = partial(
        _describe_object_batches, Folder(keys.sparkSession, root).uri
    )
    return keys.mapInArrow(
        describe_partition, f"{keys.schema.toDDL()}, size_bytes long, sha256 string"
    )


def list_objects(
    spark: SparkSession, root: str, prefix: str = "", parallel_levels: int = 0
) -> DataFrame:
    """List the `object_key`, `size_bytes`, `size_kb` and `modified_at` of all objects under a folder prefix.

    Keys are relative to `root`. Empty and hidden objects are included; folders and marker, checksum and
    temporary files are not. A missing prefix returns no rows. Folders found in each of the first
    `parallel_levels` levels are repartitioned across the cluster before they are listed.
    """
    root = Folder(spark, root).uri
    entries_df = spark.range(1, numPartitions=1).select(
        F.lit(prefix.strip("/")).alias("object_key"),
        F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("long").alias("modified_ns"),
    )
    for _ in range(parallel_levels):
        entries_df = entries_df.mapInArrow(
            partial(_expand_folders, root, False), entries_df.schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return entries_df.mapInArrow(
        partial(_expand_folders, root, True), entries_df.schema
    ).select(
        "object_key",
        "size_bytes",
        bytes_to_kb(F.col("size_bytes")).alias("size_kb"),
        F.timestamp_micros(F.expr("modified_ns div 1000")).alias("modified_at"),
    )


def resolve_filesystem(uri: str, client_cache: dict) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path, reusing cached clients."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", uri
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if store_uri not in client_cache:
        client_cache[store_uri] = fs.FileSystem.from_uri(store_uri)
    filesystem, base_path = client_cache[store_uri]
    return filesystem, base_path.rstrip("/") + path


def _object_path(base_path: str, key: str) -> str:
    if key.startswith("/") or ".." in key.split("/"):
        raise ValueError(f"object key leaves the lake: {key!r}")
    return posixpath.join(base_path, key)


def _read_chunks(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def store(
    files: fs.FileSystem, path: str, chunks: Iterable[bytes], in_place: bool = False
) -> None:
    """Write an object atomically through a hidden temporary file, or directly if `in_place` is set."""
    folder = posixpath.dirname(path)
    if files.type_name not in _OBJECT_STORES:
        files.create_dir(folder)
    write_path = path if in_place else f"{folder}/.{uuid.uuid4().hex}.partial"
    with files.open_output_stream(write_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if not in_place:
        try:
            files.move(write_path, path)
        except OSError:
            files.delete_file(write_path)
            raise


@contextmanager
def _suppress_invalid_key_errors(skip: bool = True) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        if not (
            skip and (error.errno in _INVALID_KEY_ERRNOS or "KeyTooLong" in str(error))
        ):
            raise


def _put_object_batches(root: str, skip_refused: bool, batches: Batches) -> Batches:
    client_cache = {}
    filesystem, base_path = resolve_filesystem(root, client_cache)

    def put_object(key: pa.Scalar, value: pa.Scalar) -> bool:
        source = value.as_py()
        path = _object_path(base_path, key.as_py())
        with _suppress_invalid_key_errors(skip_refused):
            if isinstance(source, bytes):
                store(
                    filesystem,
                    path,
                    [source],
                    in_place=filesystem.type_name in _OBJECT_STORES,
                )
            else:
                store(
                    filesystem,
                    path,
                    _read_chunks(*resolve_filesystem(source, client_cache)),
                )
            return True
        return False

    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        n_stored = sum(
            sum(pool.map(put_object, batch["object_key"], batch["source"]))
            for batch in batches
        )
    yield pa.record_batch({"n": [n_stored]})


def _compute_size_and_digest(
    files: fs.FileSystem, path: str
) -> tuple[int | None, str | None]:
    with _suppress_invalid_key_errors():
        if files.get_file_info(path).is_file:
            size, digest = 0, hashlib.sha256()
            for chunk in _read_chunks(files, path):
                size += len(chunk)
                digest.update(chunk)
            return size, digest.hexdigest()
    return None, None


def _describe_object_batches(root: str, batches: Batches) -> Batches:
    filesystem, base_path = resolve_filesystem(root, {})
    with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
        for batch in batches:
            paths = (
                _object_path(base_path, key) for key in batch["object_key"].to_pylist()
            )
            object_stats = list(
                pool.map(partial(_compute_size_and_digest, filesystem), paths)
            )
            batch = batch.append_column(
                "size_bytes", pa.array([size for size, _ in object_stats], pa.int64())
            )
            yield batch.append_column(
                "sha256", pa.array([digest for _, digest in object_stats], pa.string())
            )


def _expand_folders(root: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder (an entry with a null size) with its contents and pass objects through unchanged."""
    filesystem, base_path = resolve_filesystem(root, {})
    for batch in batches:
        is_folder = batch["size_bytes"].is_null()
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in batch["object_key"].filter(is_folder).to_pylist():
            entries = _walk_folder(filesystem, base_path, folder, recursive)
            while entry_batch := list(islice(entries, ENTRIES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*entry_batch))), schema=batch.schema
                )


def _walk_folder(
    files: fs.FileSystem, base_path: str, folder: str, recursive: bool
) -> Iterator[tuple]:
    for name, size, modified_ns in _list_folder(
        files, _object_path(base_path, folder).rstrip("/")
    ):
        if _INTERNAL_FILE_PATTERN.fullmatch(name):
            continue
        if size is None and recursive:
            yield from _walk_folder(
                files, base_path, posixpath.join(folder, name), recursive
            )
        else:
            yield posixpath.join(folder, name), size, modified_ns


def _list_folder(
    files: fs.FileSystem, path: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield each entry's name, size and mtime. Local folders are listed lazily; Arrow lists others eagerly."""
    if files.type_name != "local":
        for entry in files.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            yield entry.base_name, entry.size if entry.is_file else None, entry.mtime_ns
    elif os.path.isdir(path):
        with os.scandir(path) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield entry.name, (
                        None if entry.is_dir() else status.st_size
                    ), status.st_mtime_ns
