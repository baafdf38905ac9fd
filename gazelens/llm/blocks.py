"""Walk Arrow batches of documents in blocks of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 20


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges whose `column` holds about `block_bytes`; every row comes once."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Workers live on between tasks; what Arrow holds in reserve would add up beside the next task's needs.
    pa.default_memory_pool().release_unused()


def stretches(text: bytes, breaks: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a long text into parts of `size` bytes or a little more, each but the last ending with a byte of `breaks`."""
    start = 0
    while len(text) - start > size:
        ends = [end for end in (text.find(breaks[i : i + 1], start + size - 1) for i in range(len(breaks))) if end >= 0]
        if not ends:
            break
        yield text[start : min(ends) + 1]
        start = min(ends) + 1
    yield text[start:] if start else text


def texts_of(block: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a block; a null text counts as empty."""
    return [text or "" for text in block.column(column).to_pylist()]


def bytes_of(block: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a block as UTF-8; a null text counts as empty."""
    return [text or b"" for text in block.column(column).cast(pa.binary()).to_pylist()]
