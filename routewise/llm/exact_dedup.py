"""Exact duplicates by a tree merge of digest runs.

Every document gives one narrow row: the SHA-256 digest of its text without blanks, a
second, independent hash that must agree before two texts count as equal, and its rank
as the one to keep. The rows are dealt into runs. In each round, groups of runs are
exchanged and merged by digest, and every digest keeps its best document and its count,
so a text with millions of copies costs at most one row per run from the second round on.
The winners then travel back down the same tree to label every document.

Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import BLANKS, ROW_KEY, named_by_row, shuffle_partitions, with_row_key
from routewise.sources.scratch import stored

_KEY = ["digest", "proof"]


def duplicate_groups(docs: DataFrame, *, fan_in: int = 16) -> DataFrame:
    """Label every document with the equal text that stays.

    Texts are equal when they are identical after deleting all blanks; null counts as
    empty. The row with the most code points in its original text stays, then the one
    with the smallest doc_id. Returns one row per document: doc_id, keep_id, group_size,
    kept, text_sha256. Of rows repeated with the same doc_id and text, one is kept.
    """
    runs = shuffle_partitions(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, f"[{BLANKS}]+", "")
    row = F.monotonically_increasing_id()
    digests = docs.select("doc_id", F.length(text).alias("points"), bare.alias("bare"), row.alias("row")).select(
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.xxhash64("bare").alias("proof"),
        F.struct((-F.col("points")).alias("rank"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("best"),
    )
    digests = stored(digests, "digests").withColumn("run", F.pmod(F.xxhash64("best.row"), F.lit(runs)))

    def merged(rows: DataFrame, copies) -> DataFrame:
        return rows.groupBy(*_KEY, "run").agg(F.min("best").alias("best"), F.sum(copies).alias("copies"))

    first = level = merged(digests, F.lit(1))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = merged(level.withColumn("run", F.floor(F.col("run") / fan_in)), "copies")
    winners = level.select(*_KEY, F.col("best").alias("winner"), "copies")
    by_run = first.select(*_KEY, "run").join(winners, _KEY)
    return digests.join(by_run, [*_KEY, "run"]).select(
        "best.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of equal texts, with all their columns.

    Repeated rows, and rows whose doc_id is null or shared, are documents of their own; one
    with a doc_id stays rather than an equally long one without.
    """
    rows = with_row_key(docs)
    kept = duplicate_groups(named_by_row(rows)).where("kept").select("doc_id.key")
    return rows.join(kept, rows[ROW_KEY] == kept["key"], "left_semi").drop(ROW_KEY)
