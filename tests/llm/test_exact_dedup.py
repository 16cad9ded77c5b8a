import hashlib
import re
from collections import defaultdict

from routewise.llm.exact_dedup import drop_duplicates, duplicate_groups
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = ODD_TEXTS + ["a b  c", "ab c", "abc", "o n e"] + ["copy of a text"] * 50 + ["copy of\ta  text"]


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_groups_match_a_plain_comparison(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[bare(text)].append((-len(text or ""), i))
    expected = set()
    for text, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected |= {(i, keep, len(members), i == keep, digest) for _, i in members}
    found = duplicate_groups(documents(spark, TEXTS), fan_in=2).collect()
    assert len(found) == len(TEXTS)
    assert {tuple(row) for row in found} == expected


def test_repeated_rows_and_columns(spark):
    docs = documents(spark, TEXTS)
    kept = drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    texts = [bare(row.text) for row in kept.collect()]
    assert sorted(texts) == sorted({bare(text) for text in TEXTS})
    assert duplicate_groups(docs.union(docs)).where("kept").count() == len(texts)


def test_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    rows = [(None, "same text"), (4, "same text"), (None, "other"), (None, "other"), (4, "third"), (4, "third ")]
    docs = spark.createDataFrame([(i, text, {"k": 1}) for i, text in rows], "doc_id long, text string, meta map<string,int>")
    docs.write.parquet(f"{tmp_path}/docs")
    for table in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = drop_duplicates(table)
        assert kept.schema == table.schema
        assert sorted((row.text, row.doc_id) for row in kept.collect()) == [("other", None), ("same text", 4), ("third ", 4)]


def test_empty_table(spark):
    assert drop_duplicates(documents(spark, [])).collect() == []
