"""Small-file compaction for a Parquet dataset partitioned by `load_date`.

Partitions that need compaction are staged next to the dataset, in `<dataset>.compaction/<run>/new`. Each
old partition is then moved to `<run>/old` and replaced with the staged one. Nothing is deleted, so the
next run can complete an interrupted swap, and the old files are left for a retention policy to clean up.
Do not append to the dataset while compaction is running.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.jobs.stages import Counts
from rosterlake.operators.joins import skew_aware_join
from rosterlake.storage.folders import Folder
from rosterlake.storage.objects import is_visible_to_spark, list_objects
from rosterlake.storage.scratch import write_scratch

log = logging.getLogger(__name__)

PARTITION_COLUMN = "load_date"
RECORDS_PER_FILE = 1_000_000


def count_files_per_partition(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the number of data files (`n_files`) per `load_date` partition."""
    key = F.col("object_key")
    files = list_objects(spark, dataset, parallel_levels=1).where(
        is_visible_to_spark(key)
    )
    partition_date = F.regexp_extract(
        key, rf"\A{PARTITION_COLUMN}=([^/]+)/", 1
    ).try_cast("date")
    return files.groupBy(partition_date.alias(PARTITION_COLUMN)).agg(
        F.count("*").alias("n_files")
    )


def compact_partitions(
    spark: SparkSession, dataset: str, records_per_file: int = RECORDS_PER_FILE
) -> Counts:
    """Rewrite each partition into the fewest files of at most `records_per_file` records, unless already compact."""
    if records_per_file < 1:
        raise ValueError("records_per_file must be positive")
    target = Folder(spark, dataset)
    runs = Folder(spark, f"{target.uri}.compaction")
    last_run_no = max(map(int, runs.names()), default=0)
    last_run_uri = f"{runs.uri}/{last_run_no:010d}"
    for partition in set(Folder(spark, f"{last_run_uri}/old").names()) & set(
        Folder(spark, f"{last_run_uri}/new").names()
    ):
        _replace_partition_files(spark, f"{last_run_uri}/new", partition, target)

    run_uri = f"{runs.uri}/{last_run_no + 1:010d}"
    if _list_partitions(target):
        _rewrite_partitions(spark, dataset, f"{run_uri}/new", records_per_file)
    partitions = _list_partitions(Folder(spark, f"{run_uri}/new"))
    backup = Folder(spark, f"{run_uri}/old")
    for partition in partitions:
        target.move_child(partition, backup)
        _replace_partition_files(spark, f"{run_uri}/new", partition, target)
    log.info("compacted %d days of %s", len(partitions), dataset)
    return {"days_compacted": len(partitions)}


def _list_partitions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{PARTITION_COLUMN}=")]


def _rewrite_partitions(
    spark: SparkSession, dataset: str, staging_uri: str, records_per_file: int
) -> None:
    """Rewrite partitions that need compaction, numbering records by per-file offsets to avoid sorting them."""
    records = spark.read.parquet(dataset, mergeSchema=True)
    with_metadata = records.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )
    file_stats = (
        with_metadata.groupBy(PARTITION_COLUMN, "_file")
        .count()
        .join(count_files_per_partition(spark, dataset), PARTITION_COLUMN)
    )
    window = Window.partitionBy(PARTITION_COLUMN)
    is_compact = (
        F.col("n_files") == F.ceil(F.sum("count").over(window) / records_per_file)
    ) & (F.max("count").over(window) <= records_per_file)
    row_offset = F.sum("count").over(window.orderBy("_file")) - F.col("count")
    compaction_plan = file_stats.select(
        PARTITION_COLUMN,
        "_file",
        row_offset.alias("_before"),
        is_compact.alias("is_compact"),
    )
    offsets = write_scratch(
        compaction_plan.where(~F.col("is_compact")),
        "file-offsets",
        days=F.collect_set(PARTITION_COLUMN),
    )
    if not offsets.n_rows:
        return
    to_compact = with_metadata.where(
        F.col(PARTITION_COLUMN).isin(offsets.metrics["days"])
    )
    with_offsets = skew_aware_join(
        to_compact, offsets.read().select("_file", "_before"), "_file", how="inner"
    )
    # Repartition by output file, so tasks write full files plus at most one partial file per load date.
    repartitioned = with_offsets.repartition(
        PARTITION_COLUMN, F.expr(f"(_before + _row) div {records_per_file}")
    ).select(*records.columns)
    repartitioned.write.option("maxRecordsPerFile", records_per_file).parquet(
        staging_uri, partitionBy=PARTITION_COLUMN
    )


def _replace_partition_files(
    spark: SparkSession, staging_uri: str, partition: str, target: Folder
) -> None:
    if not target.has(partition):
        Folder(spark, staging_uri).move_child(partition, target)
        return
    # An append recreated the partition after an interrupted run, so move the staged files into it.
    staged = Folder(spark, f"{staging_uri}/{partition}")
    for name in staged.names():
        staged.move_child(name, Folder(spark, f"{target.uri}/{partition}"))
