import os
from itertools import permutations

import pytest

from routewise.llm.quality import fit_quality, keep_good_documents, labelled_sample, score_quality
from routewise.llm.queries import document_quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null")
    hits = {(row.quality, row.right): row.n for row in rows.selectExpr("quality", "predicted = quality as right").groupBy("quality", "right").agg({"*": "count"}).toDF("quality", "right", "n").collect()}
    for label in (0, 1):
        assert hits[label, True] / (hits[label, True] + hits.get((label, False), 0)) > 0.97


def test_learns_from_wording_alone(spark):
    # Made-up texts of one style: lower-case words of equal length, no marks, no repeats.
    words = {1: "amber birch cedar daisy elder", 0: "cheap prize bonus loans spams"}
    orders = list(permutations(range(5)))
    texts = [" ".join(words[i % 2].split()[at] for at in orders[i]) for i in range(120)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    model = fit_quality(labelled_sample(docs, labels))
    assert all((row.score > 0.5) == (row.doc_id % 2 == 1) for row in score_quality(docs, model).collect())


def test_odd_rows(spark):
    texts = [prose(60, i) for i in range(20)] + [prose(60, i).upper().replace(" ", "!! ") for i in range(20)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, label int")
    model = fit_quality(labelled_sample(docs, labels))
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i < 20) for i in range(40))
    odd = documents(spark, ODD_TEXTS)
    assert all(0 <= row.score <= 1 for row in score_quality(odd, model).collect())
    assert score_quality(odd, model).count() == len(ODD_TEXTS)
    kept = keep_good_documents(docs, model)
    assert kept.schema == docs.schema and {row.doc_id for row in kept.collect()} == set(range(20))
    assert score_quality(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError):
        fit_quality(labelled_sample(docs, labels.limit(0)))
