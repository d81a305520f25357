"""Size-balanced sharding over a fixed set of virtual slots.

Each record hashes to one of several thousand slots, and its slot never changes. Only the small slot-to-shard
map is planned, based on the bytes per slot. Rebalancing writes a new version of the map that reassigns
few slots, so earlier layouts remain readable and most records stay in the same shard.
"""

import heapq
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlake.functions.hashing import hash_bucket
from rosterlake.llm.corpus import (
    wrap_rows,
    column,
    document_identity,
    stage,
    sanitize_text,
    unwrap_rows,
)
from rosterlake.operators.windows import SlicedWindow, sum_preceding
from rosterlake.session import get_slice_count
from rosterlake.storage.folders import Folder

N_SLOTS = 8_192
# Per-record overhead, added to the text size.
ID_BYTES = 8
# Rebalancing stops once the largest and smallest shards differ by at most this fraction of the mean.
TOLERANCE = 0.01
# Slots with at most this many records are never worth slicing. Affects performance only, not results.
MIN_HOT_KEY_ROWS = 1_000


@dataclass(frozen=True)
class SlotMap:
    """One version of the layout: `shards[slot]` is the shard that a virtual slot is assigned to."""

    version: int
    n_shards: int
    shards: list[int]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment has changed since `previous`."""
        return np.flatnonzero(np.not_equal(self.shards, previous.shards)).tolist()


class ShardLayout:
    """Manages versioned slot maps, stored as JSON files under `root`, and applies them to documents.

    `n_slots` is fixed by the first version. Records are hashed by both id and text, so null ids, duplicate
    ids and duplicate texts do not cause skew; only exact duplicates always hash to the same slot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        n_slots: int = N_SLOTS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._folder = Folder(spark, root)
        self._id = id_column
        self._text = text_column
        self.n_slots = len(self.slot_map().shards) if self.versions() else n_slots

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name.endswith(".json")
        ]

    def slot_map(self, version: int | None = None) -> SlotMap:
        """Load the slot map for `version`, defaulting to the latest."""
        if not (versions := self.versions()):
            raise FileNotFoundError(
                f"{self._folder.uri} holds no slot map yet; call rebalance first"
            )
        return SlotMap(
            **json.loads(
                self._folder.read_text(
                    _version_file_name(versions[-1] if version is None else version)
                )
            )
        )

    def rebalance(
        self, docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Write and return the next slot map version, which balances `docs` by size across `n_shards` shards."""
        if not 0 < n_shards <= self.n_slots:
            raise ValueError(
                f"n_shards must be between 1 and the number of slots, {self.n_slots}"
            )
        old_map = (
            self.slot_map()
            if self.versions()
            else SlotMap(-1, 0, [n_shards] * self.n_slots)
        )
        # Give empty slots a small weight so that they are also spread across shards for future records.
        weights = self._per_slot(docs, F.sum("size")) + 1 / self.n_slots
        shards = _rebalance_shards(
            _assign_orphaned_slots(np.array(old_map.shards), weights, n_shards),
            weights,
            n_shards,
            tolerance,
        )
        new_map = SlotMap(old_map.version + 1, n_shards, shards.tolist())
        self._folder.add_file(
            _version_file_name(new_map.version), json.dumps(asdict(new_map))
        )
        return new_map

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add `size` (in bytes), `virtual_slot` and `shard` columns, without a shuffle.

        A null or empty text counts only `ID_BYTES`. Very long texts are never split, even if they skew a
        shard. Empty input gives empty output, and existing columns with these names are overwritten.
        """
        return unwrap_rows(
            self._slotted(docs), **self._placement(self.slot_map(version))
        )

    def number(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Like `assign`, but also add `position`: a contiguous 0-based row number per shard, including duplicates.

        Rows are numbered per slot and offset by cumulative slot counts, so no task processes a whole shard.
        Slots skewed by duplicate records are further split into slices.
        """
        slot_map = self.slot_map(version)
        slot_counts = self._per_slot(docs, F.count("*"))
        shard_counts = [0] * slot_map.n_shards
        offsets = []
        for shard, count in zip(slot_map.shards, slot_counts.tolist()):
            offsets.append(shard_counts[shard])
            shard_counts[shard] += count
        position = _lookup_by_slot(offsets, "long") + F.col("rank")
        return unwrap_rows(
            _rank_within_slots(self._slotted(docs), slot_counts),
            **self._placement(slot_map),
            position=position,
        )

    def write(self, docs: DataFrame, uri: str, version: int | None = None) -> None:
        """Write the output of `assign` to a new Parquet dataset partitioned by shard, avoiding small files."""
        self.assign(docs, version).hint("rebalance", "shard").write.parquet(
            uri, partitionBy="shard"
        )

    def _slotted(self, docs: DataFrame) -> DataFrame:
        text = sanitize_text(self._text)
        return wrap_rows(
            docs,
            document_identity(self._id, self._text),
            (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
            hash_bucket(self.n_slots, column(self._id).cast("long"), text)
            .cast("int")
            .alias("virtual_slot"),
        )

    def _per_slot(self, docs: DataFrame, agg_expr: Column) -> np.ndarray:
        totals = np.zeros(self.n_slots, np.int64)
        for slot, value in (
            self._slotted(docs).groupBy("virtual_slot").agg(agg_expr).collect()
        ):
            totals[slot] = value
        return totals

    @staticmethod
    def _placement(slot_map: SlotMap) -> dict[str, Column]:
        return {
            "size": F.col("size"),
            "virtual_slot": F.col("virtual_slot"),
            "shard": _lookup_by_slot(slot_map.shards, "int"),
        }


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _lookup_by_slot(values: list[int], element_type: str) -> Column:
    # The optimizer constant-folds this into a single array literal.
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")[
        F.col("virtual_slot")
    ]


def _rank_within_slots(df: DataFrame, slot_counts: np.ndarray) -> DataFrame:
    """Add each row's 0-based `rank` within its slot, using `slot_counts` to detect hot slots."""
    rank = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy("identity")) - 1
    )
    hot_threshold = max(
        slot_counts.sum() / get_slice_count(df.sparkSession),
        2 * slot_counts.mean(),
        MIN_HOT_KEY_ROWS,
    )
    if not (hot_slots := np.flatnonzero(slot_counts > hot_threshold).tolist()):
        return df.withColumn("rank", rank)
    is_hot = F.col("virtual_slot").isin(hot_slots)
    # Materialize so that the generated ids that break ties between duplicates are stable across passes.
    hot_df = stage(
        df.where(is_hot).withColumn("serial", F.monotonically_increasing_id()),
        "crowded-slots",
    ).read()
    ranked_hot_df = SlicedWindow(hot_df, "virtual_slot", ["identity", "serial"]).apply(
        hot_df, rank=sum_preceding(F.lit(1))
    )
    return (
        df.where(~is_hot)
        .withColumn("rank", rank)
        .unionByName(ranked_hot_df.drop("serial"))
    )


def _assign_orphaned_slots(
    shards: np.ndarray, weights: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign each slot whose shard does not exist to the least-loaded shard, largest slot first."""
    orphaned_slots = np.flatnonzero(shards >= n_shards)
    loads = np.bincount(shards, weights, n_shards)[:n_shards]
    load_heap = sorted(zip(loads.tolist(), range(n_shards)))
    for slot in orphaned_slots[np.argsort(-weights[orphaned_slots], kind="stable")]:
        load, shard = load_heap[0]
        shards[slot] = shard
        heapq.heapreplace(load_heap, (load + weights[slot], shard))
    return shards


def _rebalance_shards(
    shards: np.ndarray, weights: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Greedily move slots to the least-loaded shard, each time picking the one that reduces imbalance most."""
    while True:
        loads = np.bincount(shards, weights, n_shards)
        gains = weights * (loads[shards] - loads.min() - weights)
        if np.ptp(loads) <= tolerance * loads.mean() or gains.max() < 1:
            return shards
        shards[gains.argmax()] = loads.argmin()
