"""Track CSV quote state across the file splits of a task, using per-line flags computed by Spark."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidemark.kernels.edges import run_starts

QUOTE_STATE_TYPE = (
    "continues array<boolean>, ends_quoted array<boolean>, started array<bigint>"
)


def follow_quotes(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Yield whether each line ``continues`` a record, whether it ``ends_quoted``, and the count of records ``started``.

    A task cannot know whether its split begins inside a quoted field, so each value is a pair: the first element
    assumes an unquoted start and the second a quoted one. The record count is cumulative within each split.
    """
    current_split = in_quotes = records_started = None
    for columns in batches:
        splits, *flags = (column.to_numpy(zero_copy_only=False) for column in columns)
        results = []
        for start, stop in pairwise([*np.flatnonzero(run_starts(splits)), len(splits)]):
            if splits[start] != current_split:
                current_split = splits[start]
                in_quotes = np.array([False, True])
                records_started = np.zeros(2, int)
            opens_quote, stays_open, is_blank = (flag[start:stop] for flag in flags)
            n_toggles = np.cumsum(opens_quote & ~stays_open)
            last_reset = np.maximum.accumulate(
                np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
            )
            base_state = np.where(
                last_reset[:, None] >= 0,
                (opens_quote - n_toggles)[last_reset, None],
                in_quotes,
            )
            ends_quoted = (base_state + n_toggles[:, None]) % 2 == 1
            continues = np.vstack([in_quotes, ends_quoted[:-1]])
            record_counts = records_started + np.cumsum(
                ~continues & ~is_blank[:, None], axis=0
            )
            in_quotes = ends_quoted[-1]
            records_started = record_counts[-1]
            results.append((continues, ends_quoted, record_counts))
        offsets = np.arange(0, 2 * len(splits) + 1, 2, dtype=np.int32)
        pairs = [
            pa.ListArray.from_arrays(offsets, np.vstack(parts).ravel())
            for parts in zip(*results)
        ]
        yield pa.StructArray.from_arrays(pairs, ["continues", "ends_quoted", "started"])
