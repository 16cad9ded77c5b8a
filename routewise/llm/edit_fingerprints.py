"""Fingerprints that tell how far a text has been edited: order MinHash.

The elements of a text are its runs of eight characters, each numbered by how often the
run has occurred before, so repeats count. A hash deals them into bins; every bin takes
its two smallest elements, puts them back into text order, and hashes that pair. Two texts
agree in a bin only if they share both elements in the same order. So, unlike a plain
MinHash, the share of equal bins falls when parts of a text are moved or repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.common import shuffle_partitions, texts_of
from routewise.sources.scratch import stored

BINS = 64
_BIN_SHIFT = np.uint64(58)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def _mixed(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(29))


def order_minhash(text: str) -> np.ndarray:
    """One 16-bit value per bin; 0 marks a bin that no element fell into."""
    x = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    out = np.zeros(BINS, np.uint16)
    if not len(x):
        return out
    # Runs of 1, 2, 4 and 8 characters; a text shorter than eight is a single run of up to four.
    for width in (1, 2, 4):
        if len(x) <= width:
            break
        x = x[:-width] * _ODD[0] + _mixed(x[width:], _ODD[1])
    place_bits = np.uint64(max(24, len(x).bit_length()))
    places = np.arange(len(x), dtype=np.uint64)
    place_mask = (np.uint64(1) << place_bits) - np.uint64(1)
    runs = np.sort((_mixed(x, _ODD[2]) & ~place_mask) | places)
    hashes, places = runs >> place_bits, runs & place_mask
    index = np.arange(len(runs))
    first = np.r_[True, hashes[1:] != hashes[:-1]]
    occurrence = (index - np.maximum.accumulate(np.where(first, index, 0))).astype(np.uint64)
    elements = np.sort((_mixed(hashes * _ODD[3] + occurrence, _ODD[0]) & ~place_mask) | places)

    bins = elements >> _BIN_SHIFT
    start = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    low, high = elements[start], elements[np.minimum(start + 1, len(elements) - 1)]
    alone = np.diff(np.r_[start, len(elements)]) == 1
    high = np.where(alone, low, high)
    turned = (low & place_mask) > (high & place_mask)
    low, high = np.where(turned, high, low) >> place_bits, np.where(turned, low, high) >> place_bits
    pair = _mixed(_mixed(low, _ODD[1]) + high, _ODD[2]) >> np.uint64(48)
    out[bins[start].astype(np.int64)] = np.maximum(pair, np.uint64(1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of elements that two texts have in the same order, 0 to 1; two empty texts: 1."""
    used = np.count_nonzero((a != 0) | (b != 0))
    return float(np.sqrt(np.count_nonzero((a == b) & (a != 0)) / used)) if used else 1.0


def _packed(fingerprint: np.ndarray) -> bytes:
    return fingerprint.astype(">u2").tobytes()


_COLUMNS = {
    "n_chars": pa.int64(),
    "edited_sha256": pa.binary(),
    "fingerprint": pa.binary(),
    "edited_fingerprint": pa.binary(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
_SCHEMA = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    """A text against its edited form, whose last quarter is taken from the following text."""
    cut = len(text) // 4
    edited = text[: len(text) - cut] + following[:cut]
    changed = order_minhash(edited) if cut else own
    digest = hashlib.sha256(edited.encode()).digest()
    return len(text), digest, _packed(own), _packed(changed), likeness(own, changed), likeness(own, next_own)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited form of it, and compare both and the next document.

    The next document is the one that follows by doc_id; the last is followed by the
    first, a single document by itself. In the edited form, the last quarter of the code
    points gives way to as many (or all) of the first of the next document. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null counts as empty; equal texts have equal fingerprints; documents with
    the same doc_id follow each other in the order of their texts.

    Texts are shuffled once, into sorted ranges that are swept with one text of
    look-ahead. Only the last document of each range has to be paired in a second step.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, id_type = TaskContext.get().partitionId(), None, None

        def batch_of(rows: list[tuple], results: list[tuple], edge: str | None) -> pa.RecordBatch:
            ids, texts = zip(*rows) if rows else ((), ())
            columns = zip(*results) if results else [[None] * len(rows)] * len(_COLUMNS)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, id_type),
                    *(pa.array(values, kind) for values, kind in zip(columns, _COLUMNS.values())),
                    pa.array([edge] * len(rows), pa.string()),
                    pa.array(texts if edge else [None] * len(rows), pa.string()),
                    pa.array([part] * len(rows), pa.int32()),
                ],
                ["doc_id", *_COLUMNS, "edge", "text", "part"],
            )

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            ids = batch.column("doc_id").to_pylist()
            for first, texts in texts_of(batch.column("text")):
                rows, results = [], []
                for doc_id, text in zip(ids[first:], texts):
                    own = order_minhash(text)
                    if held is None:
                        yield batch_of([(doc_id, text)], [], "first")
                    else:
                        rows.append(held[:2])
                        results.append(_compared(held[1], held[2], text, own))
                    held = (doc_id, text, own)
                yield batch_of(rows, results, None)
        if held is not None:
            yield batch_of([held[:2]], [], "last")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _compared(a, order_minhash(a), b, order_minhash(b))
                for a, b in zip(batch.column("text").to_pylist(), batch.column("following").to_pylist())
            ]
            columns = zip(*results) if results else [()] * len(_COLUMNS)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, _COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *_COLUMNS])

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    swept = stored(
        texts.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(sweep, f"doc_id {kind}, {_SCHEMA}, edge string, text string, part int"),
        "edit_fingerprints",
    )
    # One row per range: which range follows, around from the last to the first.
    order = Window.orderBy("part")
    parts = swept.where("edge = 'first'").select("part")
    follows = parts.select(
        "part", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next_part")
    )
    heads = swept.where("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    tails = swept.where("edge = 'last'").select("doc_id", "text", "part")
    edges = tails.join(follows, "part").join(heads, "next_part").select("doc_id", "text", "following")
    whole = swept.where("edge is null").select("doc_id", *_COLUMNS)
    found = whole.union(edges.mapInArrow(pair, f"doc_id {kind}, {_SCHEMA}"))
    as_text = {name: F.lower(F.hex(name)) for name, kind in _COLUMNS.items() if kind == pa.binary()}
    return found.withColumns(as_text)
