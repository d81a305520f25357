import hashlib
import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterlake.schemas import LONG, build_schema
from rosterlake.sinks.json_arrays import write_json_arrays
from rosterlake.sinks.parquet import (
    write_dataset,
    write_small_dataset,
    overwrite_partitions,
)
from rosterlake.sources.json_files import PublishedJsonArrays
from rosterlake.storage import objects
from rosterlake.storage.folders import Folder
from rosterlake.storage.objects import describe_objects, list_objects, put_objects
from rosterlake.storage.publications import NotPublishedError, get_current_publication
from rosterlake.storage.scratch import create_scratch_folder
from rosterlake.storage.versioned import VersionedTable
from tests.helpers import (
    SPARK_EXCEPTIONS,
    collect_multiset,
    with_failing_row,
    make_df,
    write_files,
)

CONTENTS = {
    "raw/a.csv": "é\r\n𠮷",
    "raw/deep/er/ü b%+.csv.gz": "not gzip",
    "raw/empty": "",
    "top": "x" * 128,
}


def make_objects_df(spark, contents):
    return make_df(spark, "object_key string, content string", contents.items())


def read_stored_objects(root):
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


def read_published_json(spark, uri):
    """Return the contents of the current publication's `.json` files, sorted by file name."""
    folder = Path(get_current_publication(spark, uri).uri.removeprefix("file:"))
    return [path.read_text() for path in sorted(folder.glob("*.json"))]


class FakeObjectStore:
    """Fake object store that wraps an in-memory file system and records delegated attribute access."""

    type_name = "s3"

    def __init__(self):
        self.files = fs._MockFileSystem()
        self.used = set()

    def open_output_stream(self, path, **options):
        self.files.create_dir(path.rpartition("/")[0])
        return self.files.open_output_stream(path, **options)

    def __getattr__(self, name):
        self.used.add(name)
        return getattr(self.files, name)


def test_object_store_writes_in_place_with_one_client_and_lists_objects(monkeypatch):
    bucket = FakeObjectStore()
    opened_uris = []
    root = "s3a://example-bucket/lake"
    connector = SimpleNamespace(
        from_uri=lambda uri: opened_uris.append(uri) or (bucket, "example-bucket")
    )
    monkeypatch.setattr(
        objects,
        "fs",
        SimpleNamespace(FileSystem=connector, FileSelector=fs.FileSelector),
    )
    contents = pa.record_batch(
        {
            "object_key": list(CONTENTS),
            "source": [text.encode() for text in CONTENTS.values()],
        }
    )
    assert [
        batch["n"].to_pylist()
        for batch in objects._put_object_batches(
            root, False, [contents[:1], contents[1:]]
        )
    ] == [[4]]
    assert (opened_uris, bucket.used) == (["s3://example-bucket/"], set())

    sizes = {key: len(text.encode()) for key, text in CONTENTS.items()}
    (metadata,) = objects._describe_object_batches(
        root, [pa.record_batch({"object_key": [*CONTENTS, "absent"]})]
    )
    assert metadata["size_bytes"].to_pylist() == [*sizes.values(), None]
    null_array = pa.nulls(1, pa.int64())
    root_batch = pa.record_batch(
        {"object_key": [""], "size_bytes": null_array, "modified_ns": null_array}
    )
    listing = pa.Table.from_batches(
        objects._expand_folders(root, True, [root_batch])
    ).to_pydict()
    assert dict(zip(listing["object_key"], listing["size_bytes"])) == sizes


def test_large_folder_is_listed_lazily_in_batches(lake, monkeypatch):
    write_files(lake.root, dict.fromkeys(map(str, range(30)), ""))
    monkeypatch.setattr(objects, "ENTRIES_PER_BATCH", 10)
    null_array = pa.nulls(1, pa.int64())
    root_batch = pa.record_batch(
        {"object_key": [""], "size_bytes": null_array, "modified_ns": null_array}
    )
    batches = filter(
        len, objects._expand_folders(f"file:{lake.root}", True, [root_batch])
    )
    assert len(next(batches)) == 10
    write_files(lake.root, dict.fromkeys(map(str, range(30)), "grown"))
    assert [set(batch["size_bytes"].to_pylist()) for batch in batches] == [{5}, {5}]


def test_put_objects_preserves_bytes_and_overwrites_existing_objects(spark, lake):
    put_objects(
        make_objects_df(spark, {"raw/a.csv": "a much longer, older copy"}), lake.root
    )
    assert put_objects(make_objects_df(spark, CONTENTS), f"file://{lake.root}") == 4
    assert read_stored_objects(lake.root) == CONTENTS


def test_put_objects_copies_from_source_uri(spark, lake, tmp_path):
    data = bytes(range(256)) * 40_000
    (tmp_path / "source.gz").write_bytes(data)
    sources_df = make_df(
        spark,
        "object_key string, source_uri string",
        [("raw/copy", f"file:{tmp_path}/source.gz")],
    )
    put_objects(sources_df, lake.root)
    keys_df = make_df(
        spark, "object_key string", zip(["raw/copy", "raw/absent", "raw"])
    )
    assert collect_multiset(describe_objects(keys_df, lake.root)) == Counter(
        [
            ("raw/copy", len(data), hashlib.sha256(data).hexdigest()),
            ("raw/absent", None, None),
            ("raw", None, None),
        ]
    )


@pytest.mark.parametrize("key", ["../outside", "raw/../../outside"])
def test_put_objects_rejects_path_traversal(spark, lake, tmp_path, key):
    with pytest.raises(PySparkException, match="leaves the lake"):
        put_objects(make_objects_df(spark, {key: "x"}), lake.root)
    assert read_stored_objects(tmp_path) == {}


@pytest.mark.parametrize("parallel_levels", [0, 1, 4])
def test_listing_includes_empty_and_hidden_objects_but_excludes_markers(
    spark, lake, parallel_levels
):
    contents = CONTENTS | {"raw/_late/1.csv": "x", "raw/.notes": "xy", "raw/_2.csv": ""}
    write_files(
        lake.root,
        contents | {"raw/_SUCCESS": "", "raw/.a.crc": "x", "raw/_temporary/part": "x"},
    )
    listing_df = list_objects(spark, lake.root, "raw/", parallel_levels)
    expected = {
        (key, len(text.encode())): 1 for key, text in contents.items() if key != "top"
    }
    assert collect_multiset(listing_df, "object_key", "size_bytes") == expected


def test_listing_is_empty_for_missing_prefix(spark, lake):
    assert (
        list_objects(spark, lake.root, "processed", parallel_levels=1).collect() == []
    )


def test_smaller_or_empty_dataset_overwrites_all_existing_rows(spark, lake):
    write_dataset(spark.range(100), lake.root)
    result = write_dataset(spark.range(3), lake.root, highest=F.max("id"))
    assert (result.metrics, result.read().count()) == ({"n_rows": 3, "highest": 2}, 3)
    assert write_dataset(spark.range(0), lake.root).n_rows == 0
    assert spark.read.parquet(lake.root).dtypes == [("id", "bigint")]


@pytest.mark.parametrize("n_found", [0, 10])
def test_small_dataset_with_many_partitions_is_written_to_one_file(
    spark, lake, n_found
):
    df = spark.range(1000, numPartitions=10).where(
        f"id % 100 = 0 AND id < {100 * n_found}"
    )
    assert write_small_dataset(df, lake.root).n_rows == n_found
    assert len(list(Path(lake.root).glob("part-*"))) == 1


def test_overwrite_partitions_preserves_other_partitions(spark, lake):
    overwrite_partitions(
        make_df(spark, "n int, day int", [(1, 1), (2, 2), (3, 2)]), lake.root, "day"
    )
    result = overwrite_partitions(
        make_df(spark, "n int, day int", [(9, 2)]), lake.root, "day"
    )
    assert collect_multiset(result.read()) == Counter([(1, 1), (9, 2)])


def test_json_arrays_are_indented_ordered_and_keep_nulls(spark, lake):
    text = F.when(F.col("id") % 3 == 1, 'a "b"\n𠮷').when(F.col("id") % 3 == 2, "")
    df = spark.range(25_000).select(
        (-F.col("id")).alias("place"), "id", text.alias("text")
    )
    assert (
        write_json_arrays(df, lake.root, order_by="place", records_per_file=13_000)
        == 25_000
    )

    files = read_published_json(spark, lake.root)
    expected = [
        {"id": n, "text": [None, 'a "b"\n𠮷', ""][n % 3]}
        for n in reversed(range(25_000))
    ]
    assert len(files) == 2 and files[0].startswith('[\n  {\n    "id"')
    assert [record for text in files for record in json.loads(text)] == expected
    positions_df = PublishedJsonArrays(spark, lake.root).in_order(build_schema(id=LONG))
    assert collect_multiset(positions_df) == {(25_000 - n, n): 1 for n in range(25_000)}


@pytest.mark.parametrize("records_per_file", [1, 3, 5, 100])
def test_json_files_are_valid_arrays_despite_empty_partitions(
    spark, lake, records_per_file
):
    df = spark.range(20, numPartitions=4).where("id BETWEEN 5 AND 14")
    assert write_json_arrays(df, lake.root, records_per_file=records_per_file) == 10
    arrays = list(map(json.loads, read_published_json(spark, lake.root)))
    assert max(map(len, arrays)) <= records_per_file
    assert [record["id"] for array in arrays for record in array] == list(range(5, 15))


def test_empty_input_replaces_existing_json_with_one_empty_array(spark, lake):
    write_json_arrays(spark.range(10), lake.root, records_per_file=4)
    assert write_json_arrays(spark.range(0), lake.root) == 0
    assert list(map(json.loads, read_published_json(spark, lake.root))) == [[]]


def test_failed_publication_keeps_previous_version_current(spark, lake):
    with pytest.raises(SPARK_EXCEPTIONS, match="disk full"):
        write_json_arrays(with_failing_row(spark.range(5), "id"), lake.root)
    with pytest.raises(NotPublishedError):
        get_current_publication(spark, lake.root)
    write_json_arrays(spark.range(1), lake.root)
    with pytest.raises(SPARK_EXCEPTIONS, match="disk full"):
        write_json_arrays(
            with_failing_row(spark.range(30_000), "id"),
            lake.root,
            records_per_file=5_000,
        )
    assert list(map(json.loads, read_published_json(spark, lake.root))) == [[{"id": 0}]]


def test_versioned_table_writes_are_atomic(spark, lake):
    table = VersionedTable(spark, lake.root, build_schema(id=LONG))
    assert (table.version(), table.read().count()) == (None, 0)
    table.append(spark.range(2))
    table.append(spark.range(1))
    table.stage(spark.range(50))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(50).select(
                F.when(F.col("id") == 49, F.raise_error("disk full")).alias("id")
            )
        )
    assert collect_multiset(table.read()) == {(0,): 2, (1,): 1}

    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert collect_multiset(VersionedTable(spark, lake.root, table.schema).read()) == {
        (10,): 2,
        (11,): 1,
    }
    assert len(table.superseded_folders()) == 2
    with pytest.raises(ValueError, match="already at version 2"):
        table.append(spark.range(1), version=2)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(Folder(spark, root).uri)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
