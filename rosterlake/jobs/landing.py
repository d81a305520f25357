"""Copy source files, byte for byte, into the raw zone.

A source files DataFrame describes what to land: an `object_key` under the lake root, and either the
file's `content` or its `source_uri`.
"""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.operators.dedup import keep_last
from rosterlake.operators.frames import create_local_dataframe, repartition_small_input
from rosterlake.operators.joins import skew_aware_join, apply_bloom_filter
from rosterlake.schemas import TEXT, build_schema
from rosterlake.session import can_broadcast
from rosterlake.sinks.parquet import WriteResult, write_dataset
from rosterlake.storage.folders import Folder
from rosterlake.storage.lake import DEPARTMENTS, EMPLOYEES, RAW, RUNS, DataLake
from rosterlake.storage.objects import (
    describe_objects,
    has_hierarchical_namespace,
    is_valid_key,
    list_objects,
    put_objects,
)
from rosterlake.storage.scratch import materialize

log = logging.getLogger(__name__)

EXTENSIONS = {EMPLOYEES: ".csv", DEPARTMENTS: ".json"}
SKIP_REASONS = {
    "missing": "file not found",
    "invalid_key": "key is no plain relative path, or the store refuses it",
    "key_clash": "key is the folder of another key",
}


def build_object_key(dataset: str, zone: str = RAW) -> Column:
    """Build the object key `<zone>/<dataset>/<file_id>.<extension>` for each row of a file table."""
    return F.concat(F.lit(f"{zone}/{dataset}/"), "file_id", F.lit(EXTENSIONS[dataset]))


def source_files_from_dataset(files: DataFrame, dataset: str) -> DataFrame:
    """Return the raw zone `object_key` and the `content` for each row of a file table."""
    return files.select(build_object_key(dataset).alias("object_key"), "content")


def source_files_from_tables(
    employee_files: DataFrame, department_files: DataFrame
) -> DataFrame:
    """Union the source files from the employee and department file tables."""
    employees = source_files_from_dataset(employee_files, EMPLOYEES)
    return employees.unionByName(
        source_files_from_dataset(department_files, DEPARTMENTS)
    )


def source_files_from_folder(spark: SparkSession, source: str) -> DataFrame:
    """List the source files in a folder, treating CSV files as employees and JSON files as departments.

    Spark's readers skip names that begin with a dot or an underscore, so that character is percent-encoded
    in the key, as is a leading percent sign.
    """
    source = Folder(spark, source).uri
    relative_path = F.col("object_key")
    dataset = F.coalesce(
        *(
            F.when(F.lower(relative_path).endswith(extension), name)
            for name, extension in EXTENSIONS.items()
        )
    )
    listing = list_objects(spark, source, parallel_levels=1).where(dataset.isNotNull())
    if listing.isEmpty():
        raise FileNotFoundError(f"no CSV or JSON files under {source}")
    encoded_path = relative_path
    for char in "%._":
        encoded_path = F.regexp_replace(
            encoded_path, rf"(?<=\A|/)[{char}]", f"%{ord(char):02X}"
        )
    return listing.repartition(
        spark.sparkContext.defaultParallelism, relative_path
    ).select(
        F.concat_ws("/", F.lit(RAW), dataset, encoded_path).alias("object_key"),
        F.concat_ws("/", F.lit(source), relative_path).alias("source_uri"),
    )


def check_files_exist(expected: DataFrame, root: str) -> DataFrame:
    """Add a `present` column indicating whether each `object_key` exists under `root`."""
    listing = list_objects(expected.sparkSession, root, parallel_levels=1)
    joined = skew_aware_join(
        expected, listing.select("object_key", "size_bytes"), "object_key"
    )
    return joined.select(
        *expected.columns, F.col("size_bytes").isNotNull().alias("present")
    )


def report_missing_files(
    spark: SparkSession, root: str, keys: Sequence[str], fail: bool = False
) -> list[str]:
    """Log and return the keys missing from `root`, or raise if `fail` is set. Intended for small key lists."""
    expected = create_local_dataframe(spark, zip(keys), build_schema(object_key=TEXT))
    missing_df = check_files_exist(expected, root).where(~F.col("present"))
    missing_keys = sorted(row.object_key for row in missing_df.collect())
    if missing_keys and fail:
        raise FileNotFoundError(f"missing from {root}: {', '.join(missing_keys)}")
    for key in missing_keys:
        log.warning("%s is missing from %s; any older copy stays in use", key, root)
    return missing_keys


def land(source_files: DataFrame, lake: DataLake) -> int:
    """Write the source files to the lake, overwriting existing copies, and return the file count."""
    for dataset in EXTENSIONS:
        Folder(source_files.sparkSession, lake.path(RAW, dataset)).create()
    n_files = put_objects(source_files, lake.root)
    log.info("landed %d files under %s", n_files, lake.root)
    return n_files


def land_manifest(
    manifest: DataFrame,
    employee_files: DataFrame,
    department_files: DataFrame,
    lake: DataLake,
) -> WriteResult:
    """Copy the files listed in a manifest to their object keys and report the status of every entry.

    An entry is `missing` if its file was not delivered, `key_clash` or `invalid_key` for the other
    `SKIP_REASONS`, `replaced` if a later entry wrote a file to the same key, and otherwise `landed`. Only
    the last file per key is written, which avoids write conflicts between tasks. `size_bytes` and `sha256`
    are read back from the stored object. The report is written to the lake, with the count per status as
    its metrics.
    """
    employees, departments = (
        files.select(
            F.struct(F.lit(rank).alias("table"), "file_id").alias("file"), "content"
        )
        for rank, files in enumerate([employee_files, department_files])
    )
    files = employees.unionByName(departments)
    # Resolve entries on ids alone, so content is shuffled at most once, and only for files to be written.
    delivered = files.groupBy(F.col("file.file_id").alias("file_id")).agg(
        F.min("file").alias("file")
    )
    entries = skew_aware_join(
        manifest.select("entry_id", "file_id", "raw_key"), delivered, "file_id"
    )
    resolved = _resolve_manifest_entries(
        entries, has_hierarchical_namespace(manifest.sparkSession, lake.root)
    )

    targets = resolved.where(~F.col("clashes")).select("file", "object_key")
    join_sides = (
        (files, targets)
        if can_broadcast(targets)
        else (targets, apply_bloom_filter(files, targets, "file"))
    )
    put_objects(
        skew_aware_join(*join_sides, "file", how="inner"), lake.root, skip_refused=True
    )

    keys = repartition_small_input(resolved.drop("file"), "object_key")
    status_col = (
        F.when(F.col("file").isNull(), "missing")
        .when(F.col("clashes"), "key_clash")
        .when(F.col("size_bytes").isNull(), "invalid_key")
        .when(F.col("entry_id") < F.col("final_entry"), "replaced")
        .otherwise("landed")
    )
    report = skew_aware_join(
        entries, describe_objects(keys, lake.root), "raw_key", "object_key"
    )
    result = write_dataset(
        report.select(
            "entry_id",
            "file_id",
            "raw_key",
            status_col.alias("status"),
            "size_bytes",
            "sha256",
        ),
        lake.path(RUNS, "landing", uuid.uuid4().hex),
        **{
            status: F.count_if(F.col("status") == status)
            for status in ("landed", "replaced", *SKIP_REASONS)
        },
    )
    for status, reason in SKIP_REASONS.items():
        if n_skipped := result.metrics[status]:
            log.warning(
                "skipped %d of %d entries: %s; see %s",
                n_skipped,
                result.n_rows,
                reason,
                result.uri,
            )
    return result


def _resolve_manifest_entries(entries: DataFrame, is_hierarchical: bool) -> DataFrame:
    """Return each valid `object_key` with its `final_entry`, that entry's `file`, and a `clashes` flag."""
    valid_entries = entries.where(is_valid_key(F.col("raw_key")))
    segments = F.split("raw_key", "/")
    prefixes = F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "/")
    )
    # An entry reserves its key and, if it writes a file to a hierarchical store, every parent folder.
    paths = F.when(
        F.col("file").isNotNull() & F.lit(is_hierarchical), prefixes
    ).otherwise(F.array("raw_key"))
    exploded = valid_entries.withColumn("object_key", F.explode(paths))
    is_file = F.col("object_key") == F.col("raw_key")
    # An entry with a missing file is selected only if no file was delivered for that key.
    order = F.when(is_file, F.struct(F.col("file").isNotNull(), "entry_id"))
    latest = keep_last(
        exploded, ["object_key"], order, clashes=F.bool_or(~is_file)
    ).dropna(subset="entry_id")
    return materialize(
        latest.select(
            "object_key", F.col("entry_id").alias("final_entry"), "file", "clashes"
        ),
        "keys",
    )
