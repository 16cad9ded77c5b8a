from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from routewise.llm.mixing import apply_mix, mix_documents, mix_sources
from routewise.llm.queries import cycling_weights
from tests.llm.rows import ODD_TEXTS, documents, prose


def filled(sizes, weights, total):
    """Targets by sharing again and again what full sources cannot take."""
    target = dict.fromkeys(sizes, 0.0)
    open_, left = set(sizes), total
    while True:
        whole = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / whole >= 2 * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / whole for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full


def test_targets_and_taken_words(spark):
    # One source holds most words; another is too small for its weight.
    texts = [prose(20 + 37 * i % 400, i) for i in range(600)]
    sources = ["big"] * 5 + ["tiny", "mid", None]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs, cycling_weights, share=1.5, shard_docs=100).collect()
    again = mix_sources(docs, cycling_weights, share=1.5, shard_docs=100).collect()
    assert sorted(rows) == sorted(again)
    assert len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        assert row.size == len(texts[row.doc_id].split())
        assert 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for source in order:
        assert target[source] == pytest.approx(expected[source])
        assert taken[source] == pytest.approx(target[source], rel=0.03, abs=64)


@pytest.mark.parametrize("words", [5, 37])
def test_rare_source_of_short_texts_reaches_its_target(spark, words):
    texts = [prose(words if i % 20 == 0 else 60, i) for i in range(2000)]
    docs = documents(spark, texts, ["rare"] + ["big"] * 19)
    for share in (0.5, 1.5):
        rows = mix_sources(docs, lambda s: s.withColumn("weight", F.col("source_size") * 1.0), share=share, shard_docs=20).collect()
        assert len(rows) == len(texts) and all(row.taken <= 2 * row.size for row in rows)
        for source in ("rare", "big"):
            own = [row for row in rows if row.source == source]
            assert sum(row.taken for row in own) == pytest.approx(own[0].target, abs=32)


def test_mixed_texts_hold_the_taken_words(spark):
    docs = documents(spark, ODD_TEXTS + [prose(100, i) for i in range(30)])
    mix = mix_sources(docs, cycling_weights, share=1.5)
    taken = {row.doc_id: row.taken for row in mix.collect()}
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    words = Counter()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in mixed.collect():
        assert row.text in texts[row.doc_id]
        words[row.doc_id] += len(row.text.replace("\u00a0", "_").split())
    assert words == {doc: n for doc, n in taken.items() if n}


def test_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    texts = [prose(40 + i, i) for i in range(60)]
    ids = [None if i % 3 == 0 else i // 10 for i in range(60)]
    docs = spark.createDataFrame([(i, text, "a", {"k": k}) for k, (i, text) in enumerate(zip(ids, texts))], "doc_id long, text string, source string, meta map<string,long>")
    docs.write.parquet(f"{tmp_path}/docs")
    for table in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        mixed = mix_documents(table, cycling_weights, share=1.5).collect()
        words = sum(len(text.split()) for text in texts)
        assert sum(len(row.text.split()) for row in mixed) == pytest.approx(1.5 * words, abs=32)
        copies = Counter()
        for row in mixed:
            assert row.text.strip() in texts[row.meta["k"]]
            copies[row.meta["k"]] += len(row.text.split())
        assert len(copies) == 60 and all(n <= 2 * len(texts[i].split()) for i, n in copies.items())


def test_empty_and_blank_tables(spark):
    assert mix_sources(documents(spark, []), cycling_weights).collect() == []
    assert [row.taken for row in mix_sources(documents(spark, [None, ""]), cycling_weights).collect()] == [0, 0]
