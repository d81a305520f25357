"""Compressed binary storage for the token ids of a corpus, ordered by document id.

Folder layout:

- `blocks/*.rans`: data files, whose names sort in block order. A block contains a header, the ids and
  lengths of complete documents, and their tokens encoded with `rans`. Each block stores the coder's
  initial states and a checksum, so it can be decoded and verified independently.
- `checkpoints-*/`: a Parquet index with one row per block: its file, byte range and first token position.
- `tokens.json`: the manifest, with the corpus-wide frequency table. It is written last as the commit marker.
"""

import itertools
import json
import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.arrays import Ragged, lengths_to_offsets
from rosterlake.llm.caches import CachedEncoder
from rosterlake.llm.corpus import (
    WorkerSingleton,
    iter_chunks,
    document_identity,
    stage,
    sanitize_text,
)
from rosterlake.llm.rans import FrequencyTable
from rosterlake.llm.vocabularies import Vocabulary, open_vocabulary
from rosterlake.sinks.parquet import write_dataset
from rosterlake.storage.folders import Folder
from rosterlake.storage.objects import resolve_filesystem, store

MANIFEST_FILE = "tokens.json"
CHECKPOINT_SCHEMA = "file string, offset long, n_bytes long, start long, n_tokens long"
# Approximate size of the input text per block.
BLOCK_TEXT_BYTES = 1 << 21
BLOCKS_PER_TASK = 32
# Fan-in of the tree aggregation that sums the per-partition token counts.
COUNTS_PER_TASK = 64

# Each block starts with these magic bytes, followed by a checksum of the rest of the block.
MAGIC = b"rANS"
CHECKSUM_TAG_BYTES = len(MAGIC) + 4
# Header fields: frequency table checksum, first token position, counts of non-null and null document ids.
HEADER_FORMAT = "<IqII"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Block:
    """A block of consecutive documents: the first token's position, document ids (nulls last) and tokens."""

    start: int
    doc_ids: pa.Array
    tokens: Ragged

    def to_bytes(self, table: FrequencyTable) -> bytes:
        """Serialize the block to its storage format."""
        non_null_ids = self.doc_ids.drop_null().to_numpy().astype("<i8")
        header = struct.pack(
            HEADER_FORMAT,
            table.checksum,
            self.start,
            len(non_null_ids),
            self.doc_ids.null_count,
        )
        body = b"".join(
            [
                header,
                non_null_ids,
                self.tokens.lengths.astype("<u4"),
                table.encode(self.tokens.values),
            ]
        )
        return _build_checksum_tag(body) + body

    @classmethod
    def from_bytes(cls, data: bytes, table: FrequencyTable) -> "Block":
        """Deserialize a block. Raise `ValueError` if it is corrupt or was written with a different table."""
        body = data[CHECKSUM_TAG_BYTES:]
        if data[:CHECKSUM_TAG_BYTES] != _build_checksum_tag(body):
            raise ValueError("a token block does not match its checksum")
        table_checksum, start, n_non_null, n_null = struct.unpack_from(
            HEADER_FORMAT, body
        )
        if table_checksum != table.checksum:
            raise ValueError("a token block was written with another frequency table")
        non_null_ids = np.frombuffer(body, "<i8", n_non_null, HEADER_BYTES).copy()
        lengths = np.frombuffer(
            body, "<u4", n_non_null + n_null, HEADER_BYTES + non_null_ids.nbytes
        )
        tokens = table.decode(
            body[HEADER_BYTES + non_null_ids.nbytes + lengths.nbytes :],
            int(lengths.sum()),
        )
        doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids), pa.nulls(n_null, pa.int64())]
        )
        return cls(start, doc_ids, Ragged(tokens, lengths_to_offsets(lengths)))


class TokenFiles:
    """Reads and writes token files under `root`, which must be accessible from the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> int:
        """Tokenize each text in full, append `end_id`, write the tokens and return the total token count.

        A null or empty text is stored as just `end_id`. Rows are sorted by id (nulls last), then by text
        hash, and duplicates are preserved. Empty input produces a folder with no blocks. Other columns
        are ignored. A committed folder is never overwritten.
        """
        if MANIFEST_FILE in self._folder.names():
            raise FileExistsError(f"{self.root} already holds token files")
        vocabulary = open_vocabulary(tokenizer_path)
        if not 0 <= end_id < vocabulary.n_ids:
            raise ValueError(
                f"end_id must be below the vocabulary's size, {vocabulary.n_ids}"
            )

        texts = docs.select(
            sanitize_text(text_column).alias("text"),
            document_identity(id_column, text_column),
        )
        sort_keys = F.col("id").asc_nulls_last(), "text_hash"
        # Break ties by source partition id so that range boundaries can fall between duplicate rows.
        # Unlike a generated row id, it is stable across task retries.
        keyed_df = texts.select(
            "text", "identity.*", F.spark_partition_id().alias("origin")
        )
        sorted_df = (
            keyed_df.repartitionByRange(*sort_keys, "origin")
            .sortWithinPartitions(*sort_keys)
            .drop("origin")
        )
        encoder = WorkerSingleton(
            self.spark,
            lambda: (vocabulary, CachedEncoder(vocabulary.encode, vocabulary.n_ids)),
        )
        schema = "part int, before long, doc_ids array<long>, lengths array<long>, tokens binary, counts array<long>"
        # Materialize because compression needs the global token counts first, and tokenizing twice is expensive.
        staged_df = stage(
            sorted_df.mapInArrow(partial(_tokenize, encoder, end_id), schema),
            "token-blocks",
        ).read()

        table, partition_offsets = _totals(
            staged_df.where(F.col("counts").isNotNull()), vocabulary.n_ids
        )
        plan = WorkerSingleton(self.spark, lambda: (table, partition_offsets))
        blocks = staged_df.drop("counts").where(F.col("tokens").isNotNull())
        checkpoints = blocks.mapInArrow(
            partial(_write_files, self.root, plan), CHECKPOINT_SCHEMA
        )
        # Use a unique directory so that output from failed attempts is neither read nor deleted.
        dir_name = f"checkpoints-{uuid.uuid4().hex}"
        manifest = {
            "checkpoints": dir_name,
            "n_blocks": write_dataset(checkpoints, f"{self.root}/{dir_name}").n_rows,
        }
        manifest |= {"end_id": end_id, "frequencies": table.frequencies.tolist()}
        self._folder.add_file(MANIFEST_FILE, json.dumps(manifest))
        return int(partition_offsets[-1])

    def checkpoints(self) -> DataFrame:
        """Return the block index: each block's file, byte range and token range."""
        return self.spark.read.schema(CHECKPOINT_SCHEMA).parquet(
            f"{self.root}/{self._manifest()['checkpoints']}"
        )

    def read(self, packed: bool = False, positions: range | None = None) -> DataFrame:
        """Return one row per document, with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        `ids` is an array, or little-endian uint32 bytes if `packed` is true. If `positions` is given, only
        documents overlapping that token range are returned, and only their blocks are read.
        """
        manifest = self._manifest()
        checkpoints = self.checkpoints()
        frequencies = np.array(manifest["frequencies"])
        table = WorkerSingleton(self.spark, lambda: FrequencyTable(frequencies))
        in_range = F.lit(True)
        if positions is not None:
            start = F.col("start")
            end = F.col("start") + F.col("n_tokens")
            in_range = (
                (start < positions.stop) & (end > positions.start)
                if positions
                else F.lit(False)
            )
        n_tasks = max(
            manifest["n_blocks"] // BLOCKS_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        blocks_to_read = checkpoints.where(in_range).repartition(n_tasks)
        return blocks_to_read.mapInArrow(
            partial(_read_blocks, self.root, table, packed), schema
        ).where(in_range)

    def _manifest(self) -> dict:
        if MANIFEST_FILE not in self._folder.names():
            raise FileNotFoundError(f"{self.root} holds no complete token files")
        return json.loads(self._folder.read_text(MANIFEST_FILE))


def _build_checksum_tag(body: bytes) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _tokenize(
    encoder: WorkerSingleton[tuple[Vocabulary, CachedEncoder]],
    end_id: int,
    batches: Batches,
) -> Batches:
    """Tokenize a sorted partition, yielding one row per block and then a summary row of `counts` per token id."""
    (vocabulary, encode), partition_id = encoder.get(), pa.array(
        [TaskContext.get().partitionId()], pa.int32()
    )
    counts, list_type = np.zeros(vocabulary.n_ids, np.int64), pa.list_(pa.int64())

    def build_row(
        doc_ids=None, lengths=None, tokens=None, totals=None
    ) -> pa.RecordBatch:
        columns = {
            "doc_ids": pa.array([doc_ids], list_type),
            "lengths": pa.array([lengths], list_type),
        }
        columns |= {
            "tokens": pa.array([tokens], pa.binary()),
            "counts": pa.array([totals], list_type),
        }
        return pa.record_batch(
            {"part": partition_id, "before": [counts.sum()], **columns}
        )

    for chunk in (
        chunk
        for batch in batches
        for chunk in iter_chunks(batch.to_struct_array(), BLOCK_TEXT_BYTES)
    ):
        words, offsets = vocabulary.split(chunk.field("text"))
        encoded = encode(words)
        tokens = np.insert(encoded.values, encoded.bounds[offsets[1:]], end_id)
        yield build_row(
            chunk.field("id").to_pylist(),
            np.diff(encoded.bounds[offsets]) + 1,
            tokens.tobytes(),
        )
        counts += np.bincount(tokens, minlength=len(counts))
    if counts.any():
        yield build_row(totals=counts)


def _totals(summaries: DataFrame, n_ids: int) -> tuple[FrequencyTable, np.ndarray]:
    """Return the global frequency table and the starting token offset of each partition."""
    size_by_partition = dict(summaries.select("part", "before").collect())
    sizes = np.array(
        [
            size_by_partition.get(i, 0)
            for i in range(max(size_by_partition, default=0) + 1)
        ]
    )
    partial_sums = summaries.select("counts")
    n_partitions = len(size_by_partition)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / COUNTS_PER_TASK)
        partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
            partial(_sum_token_counts, n_ids), partial_sums.schema
        )
    counts = partial_sums.first()["counts"] if size_by_partition else [0] * n_ids
    return FrequencyTable.from_counts(np.array(counts)), lengths_to_offsets(sizes)


def _sum_token_counts(n_ids: int, batches: Batches) -> Batches:
    total = np.zeros(n_ids, np.int64)
    for batch in batches:
        total += batch["counts"].flatten().to_numpy().reshape(-1, n_ids).sum(axis=0)
    yield pa.record_batch({"counts": [total]})


def _write_files(
    root: str,
    plan: WorkerSingleton[tuple[FrequencyTable, np.ndarray]],
    batches: Batches,
) -> Batches:
    """Write a task's blocks to one file per source partition and yield their checkpoints. Retries are idempotent."""
    (table, partition_offsets), (fs, base_path) = plan.get(), resolve_filesystem(
        root, {}
    )
    dtype = np.min_scalar_type(len(table.frequencies) - 1)
    staged_rows = (row for batch in batches for row in batch.to_struct_array())

    def to_block(row: pa.StructScalar) -> Block:
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        tokens = Ragged(np.frombuffer(row["tokens"].as_buffer(), dtype), offsets)
        return Block(
            int(partition_offsets[row["part"].as_py()]) + row["before"].as_py(),
            row["doc_ids"].values,
            tokens,
        )

    def serialize_blocks(
        file_name: str, blocks: Iterator[Block], checkpoints: list[dict]
    ) -> Iterator[bytes]:
        offset = 0
        for block in blocks:
            yield (data := block.to_bytes(table))
            location = {"file": file_name, "offset": offset, "n_bytes": len(data)}
            checkpoints.append(
                {**location, "start": block.start, "n_tokens": len(block.tokens.values)}
            )
            offset += len(data)

    for _, partition_rows in itertools.groupby(
        staged_rows, key=lambda row: row["part"].as_py()
    ):
        blocks, checkpoints = map(to_block, partition_rows), []
        first = next(blocks)
        file_name = f"blocks/{first.start:020d}.rans"
        store(
            fs,
            f"{base_path}/{file_name}",
            serialize_blocks(file_name, itertools.chain([first], blocks), checkpoints),
        )
        yield pa.RecordBatch.from_pylist(checkpoints)


def _read_blocks(
    root: str, table: WorkerSingleton[FrequencyTable], packed: bool, batches: Batches
) -> Batches:
    fs, base_path = resolve_filesystem(root, {})
    for checkpoint in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{base_path}/{checkpoint['file']}") as source:
            block = Block.from_bytes(
                source.read_at(checkpoint["n_bytes"], checkpoint["offset"]), table.get()
            )
        tokens = block.tokens
        ids = tokens.to_binary() if packed else tokens.to_lists(pa.int32())
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "start": block.start + tokens.starts,
                "n_tokens": tokens.lengths,
                "ids": ids,
            }
        )
