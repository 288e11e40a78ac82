"""Text columns of Arrow batches as flat byte arrays, in pieces of bounded size.

The scanning operators hash every byte or word of whole texts. They read a column's UTF-8 bytes
straight from the Arrow buffer and handle a few megabytes at a time with array operations, so a
task's memory does not depend on how many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a single longer text is one piece of its own.
PIECE_BYTES = 2 << 20


@dataclass
class TextPiece:
    """Consecutive rows of a batch: their bytes end to end, and where each text starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray  # one more than rows: the last is len(data)

    def texts(self) -> list[bytes]:
        raw = self.data.tobytes()
        cuts = self.starts.tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


def text_pieces(batch: pa.RecordBatch, column: str = "text", piece_bytes: int = PIECE_BYTES) -> Iterator[TextPiece]:
    """Cut a batch into pieces of about ``piece_bytes`` of text; null texts count as empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextPiece(batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # Arrow keeps freed buffers, and a worker outlives its tasks
