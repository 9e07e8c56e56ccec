"""Range partitioning with explicit partition boundaries (splitters).

``repartitionByRange`` does not expose its boundaries, and a window over its result triggers another full shuffle.
With explicit splitters, the partition index is a regular column, so the sort and subsequent windows share one shuffle
and the caller knows which keys lie on a partition boundary.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.functions.text import literal

SAMPLES_PER_PARTITION = 64
# Approximate cap on the keys collected to the driver. The sample affects partition balance, but never results.
MAX_SAMPLE_SIZE = 1_000_000


def sample_for_splitters(df: DataFrame, n_slices: int) -> DataFrame:
    """Sample enough rows to choose the boundaries of ``n_slices`` range partitions."""
    sample_size = min(MAX_SAMPLE_SIZE, SAMPLES_PER_PARTITION * n_slices)
    return df.sample(min(1.0, sample_size / max(1, df.count())), seed=0)


@dataclass(frozen=True)
class Splitters:
    """Ascending boundary keys and their SQL type. Each key is the inclusive upper bound of a range partition."""

    keys: list
    key_type: str

    @classmethod
    def of(cls, sampled_keys: DataFrame, n_slices: int) -> Splitters:
        """Choose evenly spaced boundaries from a :func:`sample_for_splitters` sample.

        The sample must have a single column of short, non-null keys.
        """
        keys = sorted(key for (key,) in sampled_keys.collect())
        boundaries = (
            {keys[len(keys) * index // n_slices] for index in range(1, n_slices)}
            if keys
            else ()
        )
        return cls(sorted(boundaries), sampled_keys.dtypes[0][1])

    @property
    def n_slices(self) -> int:
        return len(self.keys) + 1

    def slice_of(self, key: str) -> str:
        """Build SQL for the partition index of ``key``: the number of splitters below it, found by binary search."""
        splitters_sql = (
            f"from_json({literal(json.dumps(self.keys))}, 'array<{self.key_type}>')"
        )
        steps = ", ".join(
            str(1 << power) for power in reversed(range(self.n_slices.bit_length()))
        )
        next_index_sql = (
            f"IF(get({splitters_sql}, below + step - 1) < {key}, below + step, below)"
        )
        return f"aggregate(array({steps}), 0, (below, step) -> {next_index_sql})"
