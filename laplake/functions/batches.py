"""Group boundary detection for the Arrow batches of a sorted partition."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_group_start(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of rows whose ``keys`` differ from the previous row. Keys must be non-null."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        is_start[1:] |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no group spans batches, allowing many small groups to be processed at once."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(is_group_start(batch, keys))[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
