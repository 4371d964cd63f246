"""Assign blocks from multiple sources to shards with a multivariate hypergeometric splitting tree.

The assignment has the same distribution as a uniform shuffle of all blocks, but needs no global shuffle.
Each shard traverses the tree from the root independently, and seeded sampling keeps every split consistent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slabhouse.llm.feistel import KeyedPermutation

SCHEDULE_SCHEMA = "shard long, slot long, source_no long, block long"


def sample_without_replacement(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for a uniform sample of `sample_size` items, without NumPy's 10^9 item limit.

    Bernoulli sampling picks a uniform subset of about the right size. Adding or removing another uniform subset
    preserves uniformity and reduces the size error to about its square root.
    """
    sampled = np.zeros_like(counts)
    while remaining := sample_size - int(sampled.sum()):
        pool = counts - sampled if remaining > 0 else sampled
        sampled = sampled + np.sign(remaining) * rng.binomial(
            pool, abs(remaining) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class ShardTree:
    """Distributes `quotas[s]` blocks of each source `s` over `shards` shards that differ by at most one block in size."""

    quotas: tuple[int, ...]
    shards: int
    seed: int = 0

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's per-source offsets (blocks assigned to earlier shards) and block counts."""
        counts = np.array(self.quotas, np.int64)
        offsets = np.zeros_like(counts)
        total_blocks = sum(self.quotas)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_size = (
                total_blocks * middle // self.shards - total_blocks * low // self.shards
            )
            left_counts = sample_without_replacement(
                counts, left_size, np.random.default_rng([self.seed, low, high])
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def blocks_of(self, shard: int) -> pa.RecordBatch:
        """Return the shard's slice of each source's permuted blocks, shuffled into slots, as `SCHEDULE_SCHEMA` rows."""
        offsets, counts = self.share_of(shard)
        blocks = []
        for source in np.flatnonzero(counts).tolist():
            permutation = KeyedPermutation(
                str(self.seed).encode(), str(source), self.quotas[source]
            )
            blocks += map(
                permutation.forward,
                range(offsets[source], offsets[source] + counts[source]),
            )
        return pa.record_batch(
            {
                "shard": np.full(len(blocks), shard),
                "slot": np.random.default_rng(
                    [self.seed, shard, shard + 1]
                ).permutation(len(blocks)),
                "source_no": np.repeat(np.arange(len(counts)), counts),
                "block": np.array(blocks, np.int64),
            }
        )

    def schedule(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand batches of shard numbers into their `SCHEDULE_SCHEMA` rows."""
        for batch in batches:
            yield from map(self.blocks_of, batch[0].to_pylist())
