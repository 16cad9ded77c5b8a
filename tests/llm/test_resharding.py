import random
from collections import defaultdict
from itertools import product

from pyspark.sql import functions as F

from routewise.llm.resharding import assign_blocks, minimum_cost_flow, reshard, shard_flow
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_flow_is_the_cheapest():
    # All ways to send whole units over a small network with a detour that pays.
    arcs = [("s", "a", 2, 0), ("s", "b", 2, 0), ("a", "x", 1, 1), ("a", "y", 2, 3), ("b", "x", 2, 1), ("b", "y", 1, 5), ("x", "t", 2, 0), ("y", "t", 2, 0)]

    def value(flows):
        net = defaultdict(int)
        for (a, b, _, _), amount in zip(arcs, flows):
            net[a] -= amount
            net[b] += amount
        balanced = all(net[node] == 0 for node in "abxy")
        return (-net["t"], sum(arc[3] * amount for arc, amount in zip(arcs, flows))) if balanced else (0, 0)

    best = min(map(value, product(*(range(arc[2] + 1) for arc in arcs))))
    found = minimum_cost_flow(arcs, "s", "t")
    assert value([found[a, b] for a, b, _, _ in arcs]) == best


def test_fewest_bytes_move():
    pick = random.Random(2)
    for shards in (3, 8, 11):
        sizes = {i: pick.randint(0, 1000) for i in range(8)}
        capacity = -(-sum(sizes.values()) // shards)
        stays, received = shard_flow(sizes, [capacity] * shards)
        least = sum(max(0, size - (capacity if i < shards else 0)) for i, size in sizes.items())
        assert sum(sizes.values()) - sum(stays.values()) == sum(received.values()) == least


def test_blocks_follow_the_flow():
    pick = random.Random(4)
    blocks = [(i % 6, pick.randint(1, 40)) for i in range(900)]
    total = sum(size for _, size in blocks)
    new = assign_blocks(blocks, [total // 9 + 1] * 9)
    sizes = defaultdict(int)
    for (_, size), shard in zip(blocks, new):
        sizes[shard] += size
    assert max(sizes.values()) - min(sizes.values()) <= 40
    stays, _ = shard_flow({i: sum(s for old, s in blocks if old == i) for i in range(6)}, [total // 9 + 1] * 9)
    assert sum(size for (old, size), shard in zip(blocks, new) if old == shard) >= sum(stays.values()) - 6 * 40


def test_every_row_in_one_shard(spark):
    # One text makes up a third of all rows; three old shards are unequal.
    texts = ODD_TEXTS + [prose(30)] * 400 + [prose(20 + i % 30, i) for i in range(800)]
    docs = documents(spark, texts).withColumn("shard", F.when(F.col("doc_id") % 7 > 0, F.col("doc_id") % 3))
    found = reshard(docs, 5, shard_blocks=16)
    rows = found.rows.collect()
    assert sorted(found.rows.columns) == sorted(docs.columns)
    strip = lambda row: tuple(value for name, value in sorted(row.asDict().items()) if name != "shard")
    assert sorted(map(str, map(strip, rows))) == sorted(map(str, map(strip, docs.collect())))
    sizes = defaultdict(int)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 16
    assert set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= max(len(text or "") for text in texts) + sum(sizes.values()) / 40
    assert {row.shard for row in spark.read.parquet(found.path).collect()} == set(found.written) == set(range(5))


def test_shards_that_fit_stay_where_they_are(spark):
    docs = documents(spark, ["same size"] * 40).withColumn("shard", (F.col("doc_id") / 10).cast("int"))
    found = reshard(docs, 4)
    assert (found.written, found.moved_bytes) == ([], 0)
    assert {(row.doc_id, row.shard) for row in found.rows.collect()} == {(i, i // 10) for i in range(40)}
    assert reshard(docs.where("false"), 4).rows.collect() == []
