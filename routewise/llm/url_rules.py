"""Judge urls by nested host and path rules with a distributed sort-merge range join.

A host is written back to front (``www.example.org`` becomes ``org.example.www.``), so a
rule's host and all its subdomains form one interval of the sorted hosts, and intervals
are either nested or apart. Urls and rules are dealt into ranges of that order; a rule
goes to every range that its interval meets. One sorted sweep per range keeps the stack
of rules whose interval is open and gives every url the longest rule that fits.

Range limits come from a bounded sample of the urls and include a row hash, so a single
popular host spreads over several ranges.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.llm.common import shuffle_partitions

_END = "\U0010ffff"  # sorts behind every key that starts with the same host
_SAMPLED_PER_RANGE = 20
_JUDGED = "host string, path string, rule string, verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without a ``://``."""
    parts = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(parts(1), upper, upper.lower()), parts(2)


def host_key(host: Column) -> Column:
    """The host's parts back to front, each followed by a dot; empty for no host."""
    return F.when(host != "", F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))).otherwise("")


class _OpenRules:
    """The stack of hosts, with their rules, whose interval holds the current key."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def close_before(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.close_before(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        self.stack[-1][1][path] = (rule, verdict)

    def longest(self, path: str) -> tuple[str, str] | None:
        """The longest rule among those open whose path starts ``path``; the nearer host wins a tie."""
        best = None
        for _, rules in reversed(self.stack):
            for size in {len(p) for p in rules}:
                found = rules.get(path[:size]) if size <= len(path) else None
                if found and (best is None or len(found[0]) > len(best[0])):
                    best = found
        return best


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]] | DataFrame, *, default: str = "allow", id_column: str = "page_id"
) -> DataFrame:
    """Give every url the verdict of the longest rule that fits it.

    ``rules`` holds (host, path, verdict); a rule fits its host and all subdomains where
    the url's path starts with the rule's path. Returns one row per page: the id, host,
    path, rule (host and path joined, else null) and verdict (else ``default``). A null
    url, or one without ``://``, has an empty host that no rule fits. Repeated pages are
    judged one by one; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), F.hex(F.xxhash64(id_column, "url")).alias("salt"))
    # The salt sorts behind the host's own rules and ahead of its subdomains.
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\x00"), "salt"))

    ranges = shuffle_partitions(spark)
    # By a hash of its own: the sampled salts must be spread like all salts.
    by_hash = urls.select("key").orderBy(F.xxhash64("key")).limit(_SAMPLED_PER_RANGE * ranges)
    sample = sorted(row.key for row in by_hash.collect())
    limits = sample[_SAMPLED_PER_RANGE // 2 :: _SAMPLED_PER_RANGE]

    at = F.pandas_udf(lambda keys: pd.Series([bisect.bisect_right(limits, k) for k in keys], dtype="int32"), "int")
    none = F.lit(None).cast("string")
    url_rows = urls.select(
        at("key").alias("range"), "key", F.lit(1).alias("kind"), "id", "host", "path", none.alias("rule"), none.alias("verdict")
    )
    rule_keys = rules.select(host_key(F.col("host")).alias("key"), "host", "path", "verdict").where("key != ''")
    rule_rows = rule_keys.select(
        F.explode(F.sequence(at("key"), at(F.concat("key", F.lit(_END))))).alias("range"),
        "key",
        F.lit(0).alias("kind"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
        "host",
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_rules = None, _OpenRules()
        for batch in batches:
            names = ("range", "key", "kind", "path", "rule", "verdict")
            found, judged = [], []
            rows = zip(*(batch.column(name).to_pylist() for name in names))
            for row, (part, key, kind, path, rule, verdict) in enumerate(rows):
                if part != current:
                    current, open_rules = part, _OpenRules()
                if kind == 0:
                    open_rules.open(key, path, rule, verdict)
                else:
                    open_rules.close_before(key)
                    found.append(row)
                    judged.append(open_rules.longest(path) or (None, default))
            kept = batch.select(["id", "host", "path"]).take(pa.array(found, pa.int64()))
            columns = [pa.array(values, pa.string()) for values in ([r for r, _ in judged], [v for _, v in judged])]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], ["id", "host", "path", "rule", "verdict"])

    swept = (
        url_rows.union(rule_rows)
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "key", "kind")
        .mapInArrow(sweep, f"id {urls.schema['id'].dataType.simpleString()}, {_JUDGED}")
    )
    return swept.withColumnRenamed("id", id_column)
