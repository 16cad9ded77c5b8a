"""Near duplicates by SimHash: a Gray-order hierarchical index over 64-bit fingerprints.

Fingerprints that differ in at most ``max_bits`` bits are linked, links form components.
The 64 bits are cut into ``max_bits + 2`` blocks; of any linked pair at least two blocks
are equal. So for each pair of blocks the fingerprints are grouped under an upper node,
the pattern of those two blocks, and every link is found below some node they share.

Below a node, fingerprints are sorted by Gray rank, where neighbours share most bits. Runs
of neighbours form tree nodes that hold the bits all their members share. Two subtrees
are compared by those masked patterns first: differences accumulate on the way down, each
bit is counted once, and whole groups are dropped as soon as the sum is too high.

Equal fingerprints enter the index once. An upper node with very many members is dealt
into slices whose pairs are compared by different tasks. Each task returns at most one
link per fingerprint and node, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import ROW_KEY, named_by_row, shuffle_partitions, texts_of, with_row_key
from routewise.sources.scratch import stored

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_RUN = 8  # children of a tree node
_PAIRS = 1 << 20  # pairs that are expanded at once


def fingerprint(text: str, words: int = 4) -> int:
    """Each bit is the majority of that bit in the XXH64 hashes of all word shingles."""
    split = text.encode().lower().split()
    if not split:
        return 0
    shingles = map(b" ".join, zip(*(split[i:] for i in range(words)))) if len(split) >= words else [b" ".join(split)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.stack([np.bincount(octets[:, i], minlength=256) for i in range(8)]) @ _BYTE_BITS
    return int(np.packbits(2 * set_bits.ravel() > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and the 64-bit fingerprint (as a signed number) of every whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, words) for _, texts in texts_of(batch.column("text")) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "code"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, code long")


def _block_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, the mask of their bits, as signed 64-bit numbers."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _gray_rank(code):
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class _Tree:
    """Nodes over sorted codes, level by level; the members of a group meet in one root."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray) -> None:
        first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        self.levels = [(codes, codes, np.arange(len(codes) + 1))]  # bits set in all, in any member; first child
        while len(first) < len(self.levels[-1][0]):
            every, some, _ = self.levels[-1]
            sizes = np.diff(np.r_[first, len(every)])
            runs = -(-sizes // _RUN)
            within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            starts = np.repeat(first, runs) + within * _RUN
            self.levels.append(
                (np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), np.r_[starts, len(every)])
            )
            first = np.cumsum(runs) - runs

    def links(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        roots = np.arange(len(self.levels[-1][0]))
        none = np.zeros(len(roots), np.uint64)
        return self._below(len(self.levels) - 1, roots, roots, none.astype(np.int64), none, max_bits)

    def _below(self, level, a, b, differ, seen, max_bits):
        """Pairs of codes under the node pairs ``(a, b)``, whose ``seen`` bits differ in ``differ`` places."""
        if level == 0:
            yield a, b
            return
        first = self.levels[level][2]
        every, some, _ = self.levels[level - 1]
        wide = first[b + 1] - first[b]
        counts = (first[a + 1] - first[a]) * wide
        blocks = np.cumsum(counts) // _PAIRS
        for block in np.split(np.arange(len(a)), np.flatnonzero(np.diff(blocks)) + 1):
            n = counts[block]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            up = np.repeat(block, n)
            i, j = first[a[up]] + at // wide[up], first[b[up]] + at % wide[up]
            keep = (i < j) if level == 1 else (i <= j)
            i, j, up = i[keep], j[keep], up[keep]
            new = ~(every[i] ^ some[i]) & ~(every[j] ^ some[j]) & ~seen[up]
            total = differ[up] + np.bitwise_count((every[i] ^ every[j]) & new)
            keep = total <= max_bits
            yield from self._below(level - 1, i[keep], j[keep], total[keep], (seen[up] | new)[keep], max_bits)


def _first_linked(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` members, the first one that links lead to."""
    label = np.arange(n)
    for a, b in links:
        while np.any(label[a] != label[b]):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while np.any(label[label] != label):
                label = label[label]
    return label


def near_links(codes: DataFrame, max_bits: int = 4, node_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all ids whose codes differ in at most ``max_bits`` bits.

    ``codes`` has one row (id, code) per distinct code.
    """
    masks = F.array(*[F.lit(mask) for mask in _block_masks(max_bits)])
    members = codes.select("id", "code", F.posexplode(masks).alias("layer", "mask")).select(
        "layer", F.col("code").bitwiseAND(F.col("mask")).alias("node"), "code", "id"
    )
    crowded = (
        members.groupBy("layer", "node").count().where(F.col("count") > node_rows)
        .select("layer", "node", F.ceil(F.col("count") / node_rows).cast("int").alias("slices"))
    )
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("code"), slices).cast("int")
    other = F.explode(F.sequence(F.lit(0), slices - 1))
    dealt = (
        members.join(crowded, ["layer", "node"], "left")
        .select("layer", "node", "code", "id", own.alias("own"), other.alias("other"))
        .select("layer", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "code", "id")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def linked(part: np.ndarray) -> pa.RecordBatch:
            keys = part[:4]
            changes = np.r_[True, np.any(keys[:, 1:] != keys[:, :-1], axis=0)]
            groups = np.cumsum(changes)
            shared = np.bincount(groups)[groups] > 1
            part, groups = part[:, shared], groups[shared]
            label = np.arange(len(groups))
            if len(groups):
                label = _first_linked(len(groups), _Tree(part[4].view(np.uint64), groups).links(max_bits))
            a = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(part[5][a]), pa.array(part[5][label[a]])], ["a", "b"])

        for batch in batches:
            part = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            if rest is not None:
                part = np.concatenate([rest, part], axis=1)
            # The last node may go on in the next batch.
            same = np.all(part[:4] == part[:4, -1:], axis=0)
            last = int(np.argmax(same)) if len(same) else 0
            rest = part[:, last:]
            if last:
                yield linked(part[:, :last])
        if rest is not None and rest.shape[1]:
            yield linked(rest)

    keys = ["layer", "node", "low", "high"]
    return (
        dealt.repartition(shuffle_partitions(codes.sparkSession), *keys)
        .sortWithinPartitions(*keys, _gray_rank(F.col("code")))
        .mapInArrow(search, "a long, b long")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id that links lead to, for every linked id: (id, component).

    Every round takes the smallest label among neighbours and then the label of that
    label, so long chains shorten quickly; it ends when no label changes.
    """
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "id"), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        lower = stored(lower, "labels")
        ahead = labels.select(F.col("id").alias("at"), F.col("label").alias("next"))
        labels = stored(
            lower.join(ahead, lower["label"] == ahead["at"]).select("id", F.least("label", "next").alias("label"), "old"), "labels"
        )
        if labels.where("label != old").isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def near_duplicates(docs: DataFrame, *, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of every document: doc_id, code, component_id.

    Texts are lower-cased (A-Z), and shingles of ``words`` words count as often as they
    occur; a shorter text is one shingle. Null and empty texts have fingerprint 0, which
    links like any other. ``component_id`` is the smallest doc_id that links lead to; a
    document without links is its own. Rows without a doc_id link like others; it is null
    where no text of the group has one. Texts that share a doc_id are not linked by that.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    labels = components(near_links(codes.select(F.col("code").alias("id"), "code"), max_bits))
    linked = codes.join(labels, codes["code"] == labels["id"]).select("code", "first_id", "component")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    linked = linked.join(smallest, "component").select("code", "smallest_id")
    groups = stored(
        codes.join(linked, "code", "left").select("code", F.coalesce("smallest_id", "first_id").alias("component_id")), "groups"
    )
    return prints.join(groups, "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, *, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document per component, the one with the smallest doc_id, with all its columns.

    Repeated rows, and rows whose doc_id is null or shared, are documents of their own; one
    with a doc_id stays rather than one without.
    """
    rows = with_row_key(docs)
    found = near_duplicates(named_by_row(rows), words=words, max_bits=max_bits)
    kept = found.where("doc_id.key = component_id.key").select("doc_id.key")
    return rows.join(kept, rows[ROW_KEY] == kept["key"], "left_semi").drop(ROW_KEY)
