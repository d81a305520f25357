"""JSON array writer for consumers that cannot read Spark's JSON Lines output."""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.storage.objects import resolve_filesystem, store
from rosterlake.storage.publications import SUCCESS_MARKER, create_next_publication

# A JSON array is not splittable and must be parsed by a single task, so keep files to about 10 MB.
RECORDS_PER_FILE = 40_000

_JSON_OPTIONS = {"pretty": "true", "ignoreNullFields": "false"}
_NEWLINE_INDENT = "\n  "


def write_json_arrays(
    df: DataFrame,
    uri: str,
    order_by: str | None = None,
    records_per_file: int = RECORDS_PER_FILE,
) -> int:
    """Publish `df` at `uri` as indented JSON array files and return the record count.

    On failure, the previous publication stays current. Null fields are included, and empty input produces
    one file containing `[]`. If given, `order_by` must be a unique column. It is dropped from the output,
    and reading the files in lexicographic order yields the sorted rows. Without it, there is no shuffle.
    """
    if order_by is not None:
        df = (
            df.repartitionByRange(order_by)
            .sortWithinPartitions(order_by)
            .drop(order_by)
        )
    json_col = F.concat(F.lit(",\n"), F.to_json(F.struct("*"), _JSON_OPTIONS))
    folder = create_next_publication(df.sparkSession, uri)
    counts_df = df.select(json_col).mapInArrow(
        partial(_write_files, folder.uri, records_per_file), "task long, n long"
    )

    counts = dict(counts_df.collect())
    per_task = [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=0) + 1)
    ]
    if not any(per_task):
        folder.add_file(_file_name(0, 0), "[]\n")
    folder.add_file(
        SUCCESS_MARKER,
        json.dumps(
            {"records_per_file": records_per_file, "records_per_task": per_task}
        ),
    )
    return sum(per_task)


def _file_name(partition_id: int, file_index: int) -> str:
    return f"part-{partition_id:010d}-{file_index:010d}.json"


def _write_files(
    folder: str, records_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's records to files. A retried task reuses the same file names."""
    (fs, base_path), partition_id, n_records = (
        resolve_filesystem(folder, {}),
        TaskContext.get().partitionId(),
        0,
    )

    def iter_chunks() -> Iterator[tuple[int, pa.Buffer]]:
        """Yield (file index, buffer) pairs, where each buffer holds consecutive indented records."""
        nonlocal n_records
        for batch in batches:
            records = pc.replace_substring(
                batch.column(0).cast(pa.large_string()), "\n", _NEWLINE_INDENT
            )
            _, offsets, data = records.buffers()
            bounds = np.frombuffer(offsets, np.int64)[records.offset :][
                : len(records) + 1
            ]
            while chunk_size := min(
                len(bounds) - 1, records_per_file - n_records % records_per_file
            ):
                yield n_records // records_per_file, data[
                    bounds[0] : bounds[chunk_size]
                ]
                bounds, n_records = bounds[chunk_size:], n_records + chunk_size

    for file_index, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        store(
            fs,
            f"{base_path}/{_file_name(partition_id, file_index)}",
            _to_json_array(map(itemgetter(1), chunks)),
        )
    yield pa.record_batch({"task": [partition_id], "n": [n_records]})


def _to_json_array(chunks: Iterator[pa.Buffer]) -> Iterable[bytes]:
    """Wrap comma-prefixed records in a JSON array, dropping the first record's comma."""
    yield b"["
    yield next(chunks)[1:]
    yield from chunks
    yield b"\n]\n"
