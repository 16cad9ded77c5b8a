"""Customers that are listed under several numbers: similar names and addresses, linked into groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.sources.scratch import new_output_path


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, so that later rounds do not compute it again."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that links (a, b) lead to, for every linked id: (id, group_id).

    Each round hands the smallest known id on by one link and ends when nothing changes, so
    it suits groups that are small, such as the numbers of one customer.
    """
    both = _kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = _kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label"), F.lit(True).alias("changed")), "labels")
    while not labels.where("changed").isEmpty():
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("label"), (F.col("near") < F.col("label")).alias("changed"))
        labels = _kept(lower, "labels")
    return labels.select(F.col("a").alias("id"), F.col("label").alias("group_id"))


def similar_pairs(texts: DataFrame, edits: int) -> DataFrame:
    """Candidate pairs (a, b) of ``texts`` (id, block, text) whose texts can be within ``edits``.

    A text is cut into ``edits + 1`` parts. Of two texts within that distance, one part of the
    shorter is found unchanged in the longer, at most ``edits`` characters from its place. So
    texts meet only in the parts they share, never all texts of a block.
    """
    parts = edits + 1

    def cut(length: Column, part: Column) -> tuple[Column, Column]:
        """Start and length of a part in a text of ``length``; the last parts take what is left over."""
        even, longer = F.floor(length / parts), part - (parts - length % parts)
        return part * even + F.greatest(longer, F.lit(0)), even + F.when(longer >= 0, 1).otherwise(0)

    def keys(rows: DataFrame, start: Column, size: Column) -> DataFrame:
        found = F.substring(F.col("text"), (start + 1).cast("int"), size.cast("int"))
        return rows.select("id", F.xxhash64("block", "length", "part", found).alias("key"))

    own = texts.withColumn("length", F.length("text")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(edits))))
    start, size = cut(F.col("length"), F.col("part"))
    indexed = keys(own, start, size).select(F.col("id").alias("b"), "key")
    # A longer text looks for the parts that texts of its length, or a little less, would have.
    shorter = F.explode(F.sequence(F.greatest(F.length("text") - edits, F.lit(0)), F.length("text")))
    probes = texts.withColumn("length", shorter).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(edits))))
    first = F.explode(F.sequence(F.greatest(start - edits, F.lit(0)), start + edits))
    probing = keys(probes.withColumn("at", first), F.col("at"), size).select(F.col("id").alias("a"), "key").distinct()
    pairs = probing.join(indexed, "key").where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def customers_under_two_numbers(customers: DataFrame, edits: int = 2) -> DataFrame:
    """Numbers that seem to belong to one customer: number, group_number (its smallest) and group_size.

    ``customers`` has number, name and address. Two numbers are linked if their addresses hold
    the same digits and at most ``edits`` characters differ in name and address together,
    whatever their case. Links join groups. Nothing is linked to a missing name or address.
    """
    named = customers.where("name is not null and address is not null").select(
        "number", F.lower("name").alias("name"), F.lower("address").alias("address")
    )
    # Numbers with the same name and address are one text, so that they need no pairs.
    texts = _kept(named.groupBy("name", "address").agg(F.min("number").alias("id")), "customer-texts")
    block = F.regexp_replace("address", "[^0-9]", "")
    candidates = similar_pairs(texts.select("id", block.alias("block"), F.concat_ws("\n", "name", "address").alias("text")), edits)
    left, right = (texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]) for side in "ab")
    both = candidates.join(left, F.col("a") == F.col("id_a")).join(right, F.col("b") == F.col("id_b"))
    name, address = (F.levenshtein(f"{c}_a", f"{c}_b", edits) for c in ("name", "address"))
    same_digits = F.regexp_replace("address_a", "[^0-9]", "") == F.regexp_replace("address_b", "[^0-9]", "")
    linked = connected_groups(both.where((name >= 0) & (address >= 0) & (name + address <= edits) & same_digits).select("a", "b"))
    groups = texts.join(linked, "id", "left").select("name", "address", F.coalesce("group_id", "id").alias("group_number"))
    members = named.join(groups, ["name", "address"]).select("number", "group_number")
    sizes = members.groupBy("group_number").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_number").select("number", "group_number", "group_size")
