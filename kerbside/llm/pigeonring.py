"""Hamming distance similarity join on 64-bit fingerprints, using the pigeonring principle.

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits,
there is a starting segment from which every chain of ``l`` consecutive segments has at most
``l * d / m`` differing bits (Qin and Xiao, 2018). For each starting segment, fingerprints are
therefore bucketed by the segments that must match exactly. Candidate pairs within a bucket are
pruned at the first chain threshold they exceed, and the full distance is computed only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
)

from kerbside.llm.batches import group_start_mask, rebatch_by_group
from kerbside.operators.joins import join_broadcast_or_salted
from kerbside.workspace import materialize

FINGERPRINT_BITS = 64

# Shuffling a fingerprint to one more bucket costs about as much as this many comparisons.
TARGET_BUCKET_SIZE = 256

# Larger buckets are split into blocks of about this size. Each pair of blocks forms one tile.
BLOCK_ROWS = 4096

TILE_KEY = ("table", "key", "low_block", "high_block")


@dataclass(frozen=True)
class PigeonringConfig:
    """Ring layout. More ``segments`` give more, smaller buckets without changing the matches."""

    segments: int
    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.segments <= FINGERPRINT_BITS:
            raise ValueError(
                "A ring needs more segments than the distance, and at most 64."
            )

    @classmethod
    def sized_for(cls, num_fingerprints: int, max_distance: int) -> PigeonringConfig:
        """Choose the fewest segments that keep the expected bucket size within the target."""
        for segments in count(max_distance + 1):
            key_bits = FINGERPRINT_BITS * (segments - max_distance) / segments
            if num_fingerprints <= TARGET_BUCKET_SIZE * 2**key_bits:
                return cls(segments, max_distance)

    def budgets(self) -> list[int]:
        """Return the Hamming distance threshold for each chain length, starting at one segment."""
        return [
            n * self.max_distance // self.segments for n in range(1, self.segments + 1)
        ]

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket key mask and chain masks for each allowed set of differing segments."""
        positions = range(self.segments)
        offsets = [
            FINGERPRINT_BITS * pos // self.segments for pos in range(self.segments + 1)
        ]
        masks = [(1 << offsets[pos + 1]) - (1 << offsets[pos]) for pos in positions]
        thresholds = self.budgets()
        key_masks, chain_masks = [], []
        for differing in combinations(positions, self.max_distance):
            if all(
                distance <= thresholds[pos] for distance, pos in enumerate(differing, 1)
            ):
                for start in positions:
                    rotated = masks[start:] + masks[:start]
                    key_masks.append(
                        sum(rotated[pos] for pos in positions if pos not in differing)
                    )
                    chain_masks.append(list(accumulate(rotated)))
        return np.array(key_masks, np.uint64), np.array(chain_masks, np.uint64)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge node pairs using union-find, compressing paths so every node points to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ring: PigeonringConfig
) -> Iterator[pa.RecordBatch]:
    _, chain_masks = ring.tables()
    # Skip the first chain (part of the bucket key) and the last (the whole fingerprint).
    filters = list(zip(chain_masks.T, ring.budgets()))[1:-1]
    for batch in rebatch_by_group(batches, TILE_KEY):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        table_ids = batch["table"].to_numpy()
        tile_ids = np.append(np.cumsum(group_start_mask(batch, TILE_KEY)), 0)
        distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
        roots = np.arange(len(distinct))
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[tile_ids[rows + offset] == tile_ids[rows]]):
            candidates = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            for chain_mask, threshold in filters:
                viable = (
                    np.bitwise_count(diff_bits & chain_mask[table_ids[candidates]])
                    <= threshold
                )
                candidates = candidates[viable]
                diff_bits = diff_bits[viable]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            roots = _union_roots(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": distinct[non_roots], "b": distinct[roots[non_roots]]}
        )


def find_spanning_edges(
    fingerprints: DataFrame, ring: PigeonringConfig, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all pairs within ``ring.max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task emits
    a spanning forest, so a large cluster of near-duplicates is never expanded into all its pairs.
    """
    masks = lit(ring.tables()[0].view(np.int64).tolist()).cast("array<bigint>")
    bucket_entries = fingerprints.select(
        "fingerprint", posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint", "table", col("fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    skewed_buckets = materialize(
        bucket_entries.groupBy("table", "key")
        .agg(ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(F.hash("fingerprint"), num_blocks)
    tiles = (
        join_broadcast_or_salted(
            bucket_entries, skewed_buckets, ["table", "key"], "left"
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least(block_id, "other"),
                "high_block": greatest(block_id, "other"),
            }
        )
        .select(*TILE_KEY, "fingerprint")
    )
    partitioned_tiles = tiles.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
    return partitioned_tiles.mapInArrow(
        partial(_link_tiles, ring=ring), "a bigint, b bigint"
    )
