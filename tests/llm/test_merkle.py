import hashlib

import pytest
from pyspark.sql import functions as F

from routewise.llm.merkle import build_manifest, folded, row_digest
from tests.llm.rows import ODD_TEXTS, documents, prose


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes, fan_out):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + fan_out])) for i in range(0, len(out[-1]), fan_out)])
    return out


def proof(tree, at, fan_out):
    found = []
    for level in tree[:-1]:
        run = level[at // fan_out * fan_out :][:fan_out]
        found += run[: at % fan_out] + run[at % fan_out + 1 :]
        at //= fan_out
    return found


def manifest_rows(docs, fan_out, page_levels):
    fields = [F.col(name) for name in ("doc_id", "source", "n_chars", "text")]
    leaves = docs.select("doc_id", "source", row_digest(*fields).alias("digest"))
    return build_manifest(leaves, group="source", order="doc_id", fan_out=fan_out, page_levels=page_levels).proofs()


@pytest.mark.parametrize(("fan_out", "page_levels"), [(2, 8), (2, 1), (3, 2)])
def test_proofs_equal_a_plain_tree(spark, fan_out, page_levels):
    # Sources of very different sizes, one of them null; one row has no id and two are equal.
    texts = ODD_TEXTS + [prose(5, i) for i in range(60)]
    docs = documents(spark, texts, ["b", "b", "b", "b", "é", None, "b"] + ["a"] * 2)
    docs = docs.union(docs.where("doc_id = 7")).union(docs.where("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    groups = {}
    for row in docs.collect():
        values = (row.doc_id, row.source, row.n_chars, row.text)
        leaf = sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
        groups.setdefault(row.source, []).append((row.doc_id if row.doc_id is not None else -1, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels([leaf for _, leaf in sorted(groups[name])], fan_out) for name in names}
    whole = levels([trees[name][-1][0] for name in names], fan_out)
    expected = sorted(
        (leaf, trees[name][-1][0], whole[-1][0], *proof(trees[name], at, fan_out), *proof(whole, i, fan_out))
        for i, name in enumerate(names)
        for at, leaf in enumerate(trees[name][0])
    )
    rows = manifest_rows(docs, fan_out, page_levels).withColumn("folded", folded(F.col("digest"), F.col("path")))
    wrong = rows.withColumn("wrong", folded(F.sha2("digest", 256), F.col("path"))).collect()
    assert sorted((r.digest, r.subroot, r.root, *(s for step in r.path for s in step.siblings)) for r in wrong) == expected
    assert all(row.folded == row.root != row.wrong for row in wrong)


def test_single_and_no_rows(spark):
    (row,) = manifest_rows(documents(spark, ["x"]), 2, 8).collect()
    assert row.digest == row.subroot == row.root and row.path == []
    assert manifest_rows(documents(spark, []), 2, 8).collect() == []
