"""Scan texts for secrets once per content, with a ledger of what has been scanned.

A document is a path to a content, and the content is named by its SHA-256 digest. The
ledger is a table of (blob, rules, findings) for every content ever scanned, partitioned
by the version of the rules. A scan looks only at pairs of content and rule version that
the ledger lacks, adds them in one commit at its end, and joins the findings back to every
path. Copies, renames and unchanged files of a later snapshot cost no second scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.common import texts_of

_SPAN = "struct<kind:string,start:long,end:long>"
_LEDGER = f"blob binary, findings array<{_SPAN}>, rules string"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets."""

    kind: str
    pattern: str
    least: int
    group: int = 0


# The order is that of findings which start at the same place.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
)


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


class SecretFinder:
    def __init__(self, rules: tuple[SecretRule, ...]) -> None:
        self.rules = [(rule, re.compile(self._shortened(rule))) for rule in rules]

    @staticmethod
    def _shortened(rule: SecretRule) -> str:
        """A single repeated class is searched for with its least length: no shorter run can match."""
        if rule.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", rule.pattern):
            return f"{rule.pattern[:-1]}{{{rule.least},}}"
        return rule.pattern

    def findings(self, text: str) -> list[tuple[int, int, int]]:
        """(start, place of the rule, end) in code points, in text order."""
        return sorted(
            (match.start(), place, match.end())
            for place, (rule, pattern) in enumerate(self.rules)
            for match in pattern.finditer(text)
            if len(match[rule.group]) >= rule.least
        )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_new_blobs(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = SECRET_RULES) -> None:
    """Scan the contents of ``docs`` that the ledger lacks for these rules, and add them."""
    version = rules_version(rules)
    known = read_ledger(docs.sparkSession, ledger_path).where(F.col("rules") == version).select("blob")
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    # One copy of each content leaves a task, so a content with many paths is no burden.
    unseen = blobs.groupBy("blob").agg(F.first("text").alias("text")).join(known, "blob", "left_anti")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(rules)
        kinds = [rule.kind for rule in rules]
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": kinds[place], "start": start, "end": end} for start, place, end in finder.findings(text)]
                for _, texts in texts_of(batch.column("text"))
                for text in texts
            ]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(found, span)], ["blob", "findings"])

    scanned = unseen.select("blob", "text").mapInArrow(scan, f"blob binary, findings array<{_SPAN}>")
    scanned.withColumn("rules", F.lit(version)).write.mode("append").partitionBy("rules").parquet(ledger_path)


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """Findings of every path: doc_id and an array of (kind, start, end) in text order.

    Offsets are code points, ``end`` is exclusive. Null counts as the empty text, which
    has no finding; repeated rows each get the findings of their content.
    """
    scan_new_blobs(docs, ledger_path, rules)
    ledger = read_ledger(docs.sparkSession, ledger_path).where(F.col("rules") == rules_version(rules))
    ledger = ledger.select("blob", "findings")
    paths = docs.select("doc_id", F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("blob"))
    return paths.join(ledger, "blob").select("doc_id", "findings")
