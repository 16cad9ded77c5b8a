"""Pack documents into training sequences by reciprocal-capacity classes.

A document that fits one sequence stays whole. Its class is the number n of documents of its
length that fill a sequence, so lengths between 1/(n + 1) and 1/n of the capacity share a
class, and a bin of that class takes exactly n documents. What they leave free is filled from
documents that have to be cut anyway, those longer than a sequence. Only where there are none,
a shorter one is cut instead.

Every worker packs its own documents as they are read: nothing is shuffled, and it holds one
open bin per class, a few bins that wait to be filled, and a few sequences' worth of ids to
fill them with. At its end these make full sequences and a few whose length is a power of two.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from routewise.llm.common import texts_of
from routewise.llm.tokens import load_tokenizer

_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
_TYPES = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]


_WAITING_BINS = 64  # bins that may wait before a short document is cut for them
_STOCK = 32  # sequences' worth of ids that may wait for bins


class Packer:
    """Bins of one worker. ``packed`` holds the rows of closed sequences until they are taken."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        if capacity & (capacity - 1):
            raise ValueError("the capacity must be a power of two")
        self.capacity, self.sequence, self.packed = capacity, first_sequence, []
        self.open: dict[int, list[tuple]] = {}
        self.waiting: deque[list[tuple]] = deque()
        self.stock: deque[tuple] = deque()  # documents to cut: (doc_id, start, ids)
        self.stocked = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        if len(ids) > self.capacity or len(self.waiting) >= _WAITING_BINS:
            self._put_in_stock(doc_id, ids)
        else:
            count = self.capacity // len(ids)
            bin_ = self.open.setdefault(count, [])
            bin_.append((doc_id, 0, ids))
            if len(bin_) == count:
                self.waiting.append(self.open.pop(count))
        while self.waiting and self._free(self.waiting[0]) <= self.stocked:
            self._close(self.waiting.popleft())
        while self.stocked > _STOCK * self.capacity:
            self._close([])

    def finish(self) -> None:
        """Close all bins; documents of bins that nothing can fill are cut to fill others."""
        left = sorted([*self.waiting, *self.open.values()], key=self._free)
        for at, bin_ in enumerate(left):
            while left[at + 1 :] and self._free(bin_) > self.stocked:
                for doc_id, _, ids in left.pop():
                    self._put_in_stock(doc_id, ids)
            if self._free(bin_) <= self.stocked:
                self._close(bin_)
            else:
                for doc_id, _, ids in bin_:
                    self._put_in_stock(doc_id, ids)
        while self.stocked:
            self._close([], min(self.capacity, 1 << self.stocked.bit_length() >> 1))
        self.waiting.clear()
        self.open = {}

    def _put_in_stock(self, doc_id, ids: np.ndarray) -> None:
        self.stock.append((doc_id, 0, ids))
        self.stocked += len(ids)

    def _free(self, bin_: list[tuple]) -> int:
        return self.capacity - sum(len(ids) for _, _, ids in bin_)

    def _close(self, bin_: list[tuple], size: int | None = None) -> None:
        """Write a bin's documents and fill it up to ``size`` from the stock."""
        pieces = [(doc_id, start, ids, len(ids)) for doc_id, start, ids in bin_]
        free = (size or self.capacity) - sum(piece[3] for piece in pieces)
        self.stocked -= free
        while free:
            doc_id, start, ids = self.stock.popleft()
            length = min(free, len(ids) - start)
            pieces.append((doc_id, start, ids, length))
            free -= length
            if start + length < len(ids):
                self.stock.appendleft((doc_id, start + length, ids))
        offset = 0
        for doc_id, start, ids, length in pieces:
            piece = ids[start : start + length].tobytes()
            self.packed.append((doc_id, start, length, piece, len(ids), self.sequence, offset))
            offset += length
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, *, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut and pack the ids of all documents, each followed by ``end_id``.

    Returns one row per piece: doc_id, start (its document's ids before it), length, ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (its place
    there). A sequence is full or its length is a power of two. Null and empty texts are
    packed as the end id alone; repeated rows are packed one by one. A document of up to
    ``capacity`` ids is cut only where no longer one is left to fill sequences.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        id_type = pa.int64()

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.packed) if packer.packed else [()] * len(_NAMES)
            arrays = [pa.array(values, kind or id_type) for values, kind in zip(columns, _TYPES)]
            packer.packed = []
            return pa.RecordBatch.from_arrays(arrays, _NAMES)

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in texts_of(batch.column("text")):
                for doc_id, text in zip(doc_ids[first:], texts):
                    packer.add(doc_id, np.append(tokenizer.ids(text), np.uint32(end_id)).astype("<u4"))
                yield rows()
        packer.finish()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
