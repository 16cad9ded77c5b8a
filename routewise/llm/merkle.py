"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves. Within each group, consecutive nodes are hashed together level by level
until one is left; the groups' last nodes are hashed together in the same way. The manifest
stores records that lead from the digest of a node to those of its children, kept in pages
of a few levels each.

A proof is found from the top: a request descends from the root by the digits of its
leaf's rank, page by page, and collects the children that it does not choose. All requests
below a page share the way to it, so that way is walked once. Segments of the way are put
together in reverse, from the leaf to the root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import numbered
from routewise.sources.scratch import stored

_PATH = "array<struct<place:int,siblings:array<string>>>"
_PATH_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))


def row_digest(*fields: Column) -> Column:
    """SHA-256 over a row's fields: byte count, ``:`` and value of each, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""

    def up(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["place"])
        after = F.slice(step["siblings"], step["place"] + 1, F.size(step["siblings"]))
        return F.sha2(F.concat(F.array_join(before, ""), node, F.array_join(after, "")), 256)

    return F.aggregate(path, leaf, up)


def siblings(path: Column) -> Column:
    """The proof as one list of digests, from the leaf to the root."""
    return F.flatten(F.transform(path, lambda step: step["siblings"]))


def page_records(nodes: list[str], fan_out: int, height: int) -> tuple[str, dict[str, list[str]]]:
    """The digest ``height`` levels above ``nodes``, and the children of every node down to them."""
    records = {}
    for _ in range(height):
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(nodes, runs))
    return nodes[0], records


def descend(digest: str, records: dict[str, list[str]], rank: int, fan_out: int, height: int) -> tuple[str, list[dict]]:
    """The node ``height`` levels below ``digest`` at ``rank``, and the way back up from it."""
    path = []
    for level in reversed(range(height)):
        children, digit = records[digest], rank // fan_out**level % fan_out
        path.append({"place": digit, "siblings": children[:digit] + children[digit + 1 :]})
        digest = children[digit]
    return digest, path[::-1]


@dataclass(frozen=True)
class Tree:
    """Nodes (part, place, digest, ...) and the pages above them, from the lowest to the top."""

    nodes: DataFrame
    levels: list[DataFrame]
    fan_out: int
    page_levels: int

    @property
    def tops(self) -> DataFrame:
        """The last node of each part: (part, digest)."""
        return self.levels[-1].select("part", "digest")

    def paths(self, above: DataFrame) -> DataFrame:
        """``nodes`` with the ``path`` from each to the root; ``above`` has (part, path) of each top."""
        fan_out, span = self.fan_out, self.fan_out**self.page_levels
        found = self.levels[-1].join(above.withColumnRenamed("part", "of"), F.col("part").eqNullSafe(F.col("of"))).drop("of")
        for nodes in [*self.levels[-2::-1], self.nodes]:

            def walk(requests: pa.Table, page: pa.Table) -> pa.Table:
                if not len(requests):
                    return requests.append_column("path", pa.array([], _PATH_TYPE))
                top = page.select(["digest", "height", "names", "children", "path"]).to_pylist()[0]
                records, ways = dict(zip(top["names"], top["children"])), []
                for place, digest in zip(requests["place"].to_pylist(), requests["digest"].to_pylist()):
                    reached, way = descend(top["digest"], records, place % span, fan_out, top["height"])
                    if reached != digest:
                        raise ValueError(f"the manifest leads to {reached} instead of {digest}")
                    ways.append(way + top["path"])
                return requests.drop_columns(["page"]).append_column("path", pa.array(ways, _PATH_TYPE))

            requests = nodes.withColumn("page", F.floor(F.col("place") / span))
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
            pages = found.withColumnRenamed("place", "page")
            found = requests.groupBy("part", "page").cogroup(pages.groupBy("part", "page")).applyInArrow(walk, f"{columns}, path {_PATH}")
        return found


def build_tree(nodes: DataFrame, *, fan_out: int, page_levels: int, name: str) -> Tree:
    """Hash runs of ``fan_out`` nodes together until each part has one left.

    ``nodes`` has (part, place, total, digest, ...): a node's rank in its part, from 0, and
    the part's size.
    """
    span = fan_out**page_levels

    def page(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total, height = table["total"][0].as_py(), 0
        # A page below others has its full height, even if it holds a single node.
        while height < page_levels and fan_out**height < total:
            height += 1
        digest, records = page_records(table["digest"].to_pylist(), fan_out, height)
        row = {"place": table["page"][0].as_py(), "total": -(-total // span), "digest": digest, "height": height}
        row |= {"names": list(records), "children": list(records.values())}
        found = pa.Table.from_pylist([row], schema)
        return found.add_column(0, "part", table["part"].slice(0, 1))

    schema = pa.schema(
        [("place", pa.int64()), ("total", pa.int64()), ("digest", pa.string()), ("height", pa.int32())]
        + [("names", pa.list_(pa.string())), ("children", pa.list_(pa.list_(pa.string())))]
    )
    kind = nodes.schema["part"].dataType.simpleString()
    columns = f"part {kind}, place long, total long, digest string, height int, names array<string>, children array<array<string>>"
    levels, below = [], nodes
    while not levels or (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        keyed = below.select("part", "place", "total", "digest", F.floor(F.col("place") / span).alias("page"))
        levels.append(stored(keyed.groupBy("part", "page").applyInArrow(page, columns), f"{name}-{len(levels)}"))
        below = levels[-1]
    return Tree(nodes, levels, fan_out, page_levels)


@dataclass(frozen=True)
class Manifest:
    """The trees of all groups, and the one above them."""

    groups: Tree
    whole: Tree

    @cached_property
    def root(self) -> str | None:
        """The digest of the whole dataset; None for an empty one."""
        top = self.whole.tops.first()
        return top and top.digest

    def proofs(self) -> DataFrame:
        """Every leaf's row with its ``subroot``, the ``root`` and its ``path`` to that."""
        start = self.whole.tops.select("part", F.array().cast(_PATH).alias("path"))
        above = stored(self.whole.paths(start).select(F.col("group").alias("part"), F.col("digest").alias("subroot"), "path"), "group-paths")
        found = self.groups.paths(above.select("part", "path")).alias("leaf")
        subroots = above.select(F.col("part").alias("of"), "subroot")
        return found.join(subroots, F.col("leaf.part").eqNullSafe(F.col("of"))).select(
            "leaf.*", "subroot", F.lit(self.root).alias("root")
        ).drop("part", "place", "total")


def build_manifest(leaves: DataFrame, *, group: str, order: str, fan_out: int = 2, page_levels: int = 8) -> Manifest:
    """Build and store the manifest of ``leaves``: their ``digest``, group, order and further columns.

    Leaves ascend by ``order``, then by digest where it repeats; null comes first, in groups
    and in order. Repeated rows are leaves of their own. An empty table has no root.
    """
    narrow = leaves.withColumnRenamed(group, "part")
    nodes = numbered(narrow, ["part"], [order, "digest"], "leaves")
    groups = build_tree(nodes, fan_out=fan_out, page_levels=page_levels, name="group-pages")
    tops = numbered(groups.tops.withColumnRenamed("part", "group"), [], ["group"], "subroots").withColumn("part", F.lit(0))
    return Manifest(groups, build_tree(tops, fan_out=fan_out, page_levels=page_levels, name="root-pages"))
