"""Source file metadata: which file a record came from and how files are ordered within a folder.

A file named `<number>.<extension>` directly in the folder uses that number as its `file_id` and
sorts numerically. Any other file has a null `file_id` and is identified by its `file_path`
relative to the folder. These files sort first, ordered by path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.storage.folders import Folder

FILE_KEY = ["file_id", "file_path"]
FILE_ORDER = "file_order"

CODEC_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")

_NUMBERED_FILE_PATTERN = r"\A-?[0-9]+(\.[A-Za-z]\w*)+\z"


def file_key(path: Column) -> list[Column]:
    """Return the `file_id` and `file_path` columns for a relative path. Only one of the two is set."""
    file_id = _parse_file_id(path)
    return [file_id.alias("file_id"), F.when(file_id.isNull(), path).alias("file_path")]


def scanned_file_key(spark: SparkSession, folder: str) -> list[Column]:
    """Return the `file_key` of the current input file in a scan of `folder`."""
    file_id = _parse_file_id(_relative_url(spark, folder))
    path = F.when(file_id.isNull(), scanned_relative_path(spark, folder))
    return [file_id.alias("file_id"), path.alias("file_path")]


def scanned_relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the current input file's path relative to `folder`, URL-decoded to match a file listing."""
    return F.url_decode(
        F.replace(_relative_url(spark, folder), F.lit("+"), F.lit("%2B"))
    )


def file_order(*position_columns: Column | str) -> Column:
    """Build a sort key that orders records by file, then by `position_columns` within the file."""
    return F.struct(*FILE_KEY, *position_columns).alias(FILE_ORDER)


def is_compressed() -> Column:
    """Check whether the current input file has the extension of a compression codec that Spark supports."""
    return F.lower(F.substring_index("_metadata.file_name", ".", -1)).isin(
        *CODEC_EXTENSIONS
    )


def scan_whole_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read each non-empty file as one row with its file key and `content`."""
    files_df = spark.read.text(uri, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        *scanned_file_key(spark, uri), F.col("value").alias("content")
    )


def scan_uncompressed_files(spark: SparkSession, uri: str, only: Column) -> DataFrame:
    """Read the files whose `_metadata` matches the predicate `only`.

    Like `scan_whole_files`, but twice as fast and without decompression.
    """
    files_df = spark.read.load(uri, "binaryFile", recursiveFileLookup=True).where(only)
    return files_df.select(
        *scanned_file_key(spark, uri), F.col("content").cast("string")
    )


def as_whole_files(file_drops_df: DataFrame) -> DataFrame:
    """Convert a file drop table to the `scan_whole_files` schema so it can be parsed without landing."""
    return file_drops_df.select(
        "file_id", F.lit(None).cast("string").alias("file_path"), "content"
    )


def _relative_url(spark: SparkSession, folder: str) -> Column:
    url = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    prefix = Folder(spark, folder).uri.rstrip("/") + "/"
    # This runs for every record, so detect the common case by comparing lengths instead of searching the URL.
    is_direct_child = F.octet_length(url) - F.octet_length(file_name) == len(
        prefix.encode()
    )
    nested_path = F.substr(
        url, F.length(F.substring_index(url, "/", prefix.count("/"))) + 2
    )
    return F.when(is_direct_child, file_name).otherwise(nested_path)


def _parse_file_id(path: Column) -> Column:
    return F.when(
        path.rlike(_NUMBERED_FILE_PATTERN),
        F.substring_index(path, ".", 1).try_cast("long"),
    )
