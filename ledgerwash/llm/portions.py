"""Arrow columns of text in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 1 << 22


def portions(texts: pa.Array, most: int = PORTION_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of successive portions with up to ``most`` bytes.

    Only a single longer text makes a portion of its own, so working memory
    doesn't depend on the size of an Arrow batch.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield at, to - at
        at = to
