"""Move a sharded dataset to new shard capacities with as few bytes as possible.

The rows of a shard are grouped into blocks by their text, so that equal texts move
together; only a text with very many copies makes several blocks. From the old shards' sizes
and the new capacities, a minimum-cost flow says how many bytes each shard keeps and how many
it sends or receives. Whole blocks then follow that flow, the largest first, and only the
shards whose rows change are written anew.

The driver sees one row per block, whose number depends on the numbers of shards alone.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import shuffle_partitions
from routewise.sources.scratch import new_output_path, stored

ROW_BYTES = 16  # what a row takes besides its text


def row_size(text):
    """UTF-8 bytes of a text, if any, and a fixed number for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def minimum_cost_flow(arcs: list[tuple], source, sink) -> dict[tuple, int]:
    """The largest flow of least cost over ``arcs`` (from, to, capacity, cost), by shortest augmenting paths."""
    room, cost, near = {}, {}, defaultdict(list)
    for a, b, capacity, price in arcs:
        room[a, b], room[b, a] = capacity, 0
        cost[a, b], cost[b, a] = price, -price
        near[a].append(b)
        near[b].append(a)
    while True:
        best, came, waiting = {source: 0}, {}, deque([source])
        while waiting:
            a = waiting.popleft()
            for b in near[a]:
                if room[a, b] and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], came[b] = best[a] + cost[a, b], a
                    waiting.append(b)
        if sink not in best:
            return {(a, b): room[b, a] for a, b, _, _ in arcs}
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        amount = min(room[arc] for arc in path)
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount


def shard_flow(sizes: dict[int, int], capacities: list[int]) -> tuple[dict[int, int], dict[int, int]]:
    """Bytes that stay in each old shard, and bytes that each new shard receives.

    Staying costs nothing, every byte that changes its shard costs one. Bytes on the move
    pass a common node, as it does not matter for the cost which shard they come from.
    """
    arcs = [("all", ("old", i), size, 0) for i, size in sizes.items()]
    arcs += [(("old", i), ("new", i), size, 0) for i, size in sizes.items() if i < len(capacities)]
    arcs += [(("old", i), "moving", size, 1) for i, size in sizes.items()]
    arcs += [("moving", ("new", j), capacity, 0) for j, capacity in enumerate(capacities)]
    arcs += [(("new", j), "end", capacity, 0) for j, capacity in enumerate(capacities)]
    flow = minimum_cost_flow(arcs, "all", "end")
    stays = {i: flow.get((("old", i), ("new", i)), 0) for i in sizes}
    return stays, {j: flow["moving", ("new", j)] for j in range(len(capacities))}


def assign_blocks(blocks: list[tuple], capacities: list[int]) -> list[int]:
    """A new shard for each block (old shard, size): blocks stay or move as ``shard_flow`` says."""
    sizes = defaultdict(int)
    for old, size in blocks:
        sizes[old] += size
    stays, _ = shard_flow(sizes, capacities)
    shards, free = [-1] * len(blocks), list(capacities)
    by_size = sorted(range(len(blocks)), key=lambda at: (-blocks[at][1], blocks[at][0], at))
    for at in by_size:
        old, size = blocks[at]
        if size <= stays[old]:
            stays[old] -= size
            free[old] -= size
            shards[at] = old
    # What a shard may still receive is the flow's amount, corrected for blocks that did not fit.
    heap = [(-room, j) for j, room in enumerate(free)]
    heapq.heapify(heap)
    for at in by_size:
        if shards[at] < 0:
            room, shards[at] = heap[0]
            heapq.heapreplace(heap, (room + blocks[at][1], shards[at]))
    return shards


@dataclass(frozen=True)
class Resharded:
    """``rows`` are all rows with their new ``shard``; ``path`` holds the files of the ``written`` shards."""

    rows: DataFrame
    path: str
    written: list[int]
    moved_bytes: int


def reshard(rows: DataFrame, shards: int, *, shard_blocks: int = 64) -> Resharded:
    """Spread ``rows`` over ``shards`` shards of nearly equal bytes.

    ``rows`` has ``shard``, where each row lies now (0, 1, ...; null counts as 0), doc_id
    and text. Shards that gain or lose rows are written as ``shard=N`` folders below a new
    path; the others stay where they are. Sizes differ by about a block, a ``shard_blocks``-th
    of a shard, or by the largest text. Rows equal in text and doc_id stay together; null
    texts are equal. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    old = F.coalesce("shard", F.lit(0)).cast("int")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    placed = rows.withColumns({"old": old, "bucket": text_hash, "piece": F.xxhash64("doc_id", F.lit(1))})
    sizes = stored(placed.select("old", "bucket", "piece", row_size(F.col("text")).alias("size")), "row-sizes")
    total, last = sizes.agg(F.sum("size"), F.max("old")).first()
    if total is None:
        return Resharded(rows.withColumn("shard", old), "", [], 0)
    buckets = -(-shards * shard_blocks // (last + 1))
    most = -(-total // (shards * shard_blocks))

    # Buckets above a block's size are cut by doc_id. There are at most twice as many blocks as planned.
    bucket = F.pmod("bucket", F.lit(buckets)).cast("int")
    pieces = F.ceil(F.col("size") / most).cast("int")
    crowded = stored(
        sizes.groupBy("old", bucket.alias("bucket")).agg(F.sum("size").alias("size")).select("old", "bucket", pieces.alias("pieces")), "buckets"
    )
    in_block = lambda df: df.withColumn("bucket", bucket).join(F.broadcast(crowded), ["old", "bucket"]).withColumn(
        "piece", F.pmod("piece", F.col("pieces")).cast("int")
    )
    blocks = in_block(sizes).groupBy("old", "bucket", "piece").agg(F.sum("size").alias("size")).orderBy("old", "bucket", "piece").collect()
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    new = assign_blocks([(block.old, block.size) for block in blocks], capacities)
    moves = [(b.old, b.bucket, b.piece, j) for b, j in zip(blocks, new)]
    changed = {j for b, j in zip(blocks, new) if j != b.old} | {b.old for b, j in zip(blocks, new) if j != b.old}

    plan = spark.createDataFrame(moves, "old int, bucket int, piece int, new int")
    names = [name for name in rows.columns if name != "shard"]
    moved = in_block(placed).join(F.broadcast(plan), ["old", "bucket", "piece"]).select(
        *names, F.col("new").alias("shard"), (F.col("bucket") + F.col("piece")).alias("bucket")
    )
    path = new_output_path(spark, "shards")
    writers = max(1, shuffle_partitions(spark) // shards)
    file = F.col("shard") * writers + F.col("bucket") % writers
    (
        moved.where(F.col("shard").isin(*changed) if changed else F.lit(False))
        .repartitionById(shards * writers, file)
        .drop("bucket")
        .sortWithinPartitions("shard")
        .write.partitionBy("shard")
        .parquet(path)
    )
    written = sorted(changed & set(new))
    schema = moved.select(*names, "shard").schema
    kept = placed.where(~F.col("old").isin(*changed) if changed else F.lit(True)).select(*names, F.col("old").alias("shard"))
    result = spark.read.schema(schema).parquet(path).union(kept) if written else kept
    return Resharded(result, path, written, sum(b.size for b, j in zip(blocks, new) if j != b.old))
