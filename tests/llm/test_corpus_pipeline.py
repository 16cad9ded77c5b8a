import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose

NEAR = prose(400)
# Good texts are prose, bad ones shout; copies and near copies of one text, and odd rows.
TEXTS = (
    [prose(60 + i, 7 * i) + "." for i in range(40)]
    + ["BUY NOW!!! $$$ CLICK HERE!!! " * (5 + i) for i in range(40)]
    + [NEAR, NEAR, NEAR + " ", NEAR.replace("alder0", "alder1", 1)]
    + ODD_TEXTS
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and labels, with columns whose names the stages use themselves."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, TEXTS).withColumns({"label": F.lit("x"), "kept_id": F.lit(1), "passes": F.lit(None).cast("int")})
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, None if i >= 80 else int(i < 40)) for i in range(len(TEXTS))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        left[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    good, exact, near, mixed = left.values()
    assert set(range(40)) <= good and not good & set(range(40, 80))
    assert {80, 81, 82, 83} <= good and exact & {80, 81, 82, 83} == {82, 83}
    assert len(near & {82, 83}) == 1 and near < exact
    assert mixed <= near


def test_every_packed_document_is_whole(spark, folder):
    pieces, sequences = defaultdict(int), defaultdict(int)
    rows = corpus_pipeline.run(spark, folder).collect()
    for row in rows:
        pieces[row.doc_id] += row.length
        sequences[row.sequence_id] += row.length
    totals = {row.doc_id: row.doc_tokens for row in rows}
    assert rows and all(pieces[i] >= totals[i] for i in totals)
    assert all(size <= 1024 and re.fullmatch("10*", f"{size:b}") for size in sequences.values())


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
