"""Small relational building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Each key's row with the smallest ``order`` value (nulls in a key form one group).

    Written as ``min(struct(order, ...))`` so every task combines its rows before the
    shuffle: at most one row per key and task crosses the network, however skewed the
    keys are. ``count_as`` adds the number of rows of each key.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c != order and c not in keys]
    aggs = [F.min(F.struct(order, *rest)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    picked = [F.col(f"_first.{c}").alias(c) for c in [order, *rest] if c not in keys]
    extra = [count_as] if count_as else []
    return out.select(*keys, *picked, *extra)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys``; keys in ``null_safe`` also match null to null.

    The right side's key columns are dropped, so the result keeps the left's, and a
    boolean ``_matched`` column tells whether a right row was found.
    """
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns],
        F.lit(True).alias("_hit"),
    )
    cond: Column | None = None
    for k in keys:
        term = (
            F.col(k).eqNullSafe(F.col(f"_r_{k}")) if k in null_safe else F.col(k) == F.col(f"_r_{k}")
        )
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.withColumn("_matched", F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_hit", *[f"_r_{k}" for k in keys]
    )


def deal_out(members: DataFrame, keys: Sequence[str], member: str, shares: DataFrame) -> DataFrame:
    """``members`` with the columns of the share that each belongs to.

    ``shares`` split the members with equal ``keys`` by their rank: each takes those behind
    ``after`` up to ``upto``. Ranks are counted in 64 parts per key, so that no task has to
    sort all members of a large one.
    """
    salted = members.withColumn("_salt", F.pmod(F.xxhash64(member), F.lit(64)))
    earlier = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("c")
    own = F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(member))
    same = lambda a, b, names: [F.col(f"{a}.{name}").eqNullSafe(F.col(f"{b}.{name}")) for name in names]
    ranked = salted.withColumn("_own", own).alias("m").join(counts, same("m", "c", [*keys, "_salt"]))
    ranked = ranked.select(*[F.col(f"m.{name}") for name in members.columns], (F.col("_own") + F.col("_earlier")).alias("_rank")).alias("r")
    within = [F.col("_rank") > F.col("s.after"), F.col("_rank") <= F.col("s.upto")]
    rest = [f"s.{name}" for name in shares.columns if name not in (*keys, "after", "upto")]
    return ranked.join(shares.alias("s"), [*same("r", "s", keys), *within]).select(*[f"r.{name}" for name in members.columns], *rest)


def distinct_lines(invoices: DataFrame) -> DataFrame:
    """Invoice lines with repeated export copies removed.

    Copies share ``(invoice_no, line_no)`` and all other values, so dropping duplicates on
    the key keeps exactly one copy of each line.
    """
    return invoices.dropDuplicates(["invoice_no", "line_no"])
