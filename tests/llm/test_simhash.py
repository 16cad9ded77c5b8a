import random

import pytest
import xxhash

from routewise.llm.simhash import components, drop_near_duplicates, fingerprint, near_duplicates, near_links
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes, links=4):
    """Smallest index that links lead to, by comparing every pair."""
    label = list(range(len(codes)))
    near = [[j for j, b in enumerate(codes) if (a ^ b).bit_count() <= links] for a in codes]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            low = min(label[j] for j in others)
            changed |= low < label[i]
            label[i] = low
    return label


def signed(code):
    return code - (1 << 64) if code >> 63 else code


def test_documents(spark):
    texts = ODD_TEXTS + [prose(300, 5), prose(301, 5), prose(300, 5).upper(), prose(300, 71)] + [prose(50, 2)] * 30
    rows = near_duplicates(documents(spark, texts)).collect()
    codes = [plain_fingerprint(text) for text in texts]
    assert [fingerprint(text or "") for text in texts] == [signed(code) for code in codes]
    assert {tuple(row) for row in rows} == {
        (i, signed(code), label) for i, (code, label) in enumerate(zip(codes, plain_components(codes)))
    }
    assert len(rows) == len(texts)


@pytest.mark.parametrize("node_rows", [4096, 5])
def test_links_join_all_near_codes(spark, node_rows):
    # Chains and dense clusters around a few centres, and codes far from all others.
    draw = random.Random(1)
    codes = [draw.getrandbits(64) for _ in range(300)]
    for centre in codes[:6]:
        member = centre
        for _ in range(60):
            member ^= sum(1 << bit for bit in draw.sample(range(64), draw.choice([1, 3, 4, 5])))
            codes.append(member)
            member = centre if draw.random() < 0.5 else member
    codes = list(dict.fromkeys(codes))
    table = spark.createDataFrame([(i, signed(code)) for i, code in enumerate(codes)], "id long, code long")
    found = {row.id: row.component for row in components(near_links(table, 4, node_rows)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == plain_components(codes)


def test_missing_and_shared_ids(spark):
    texts = [prose(400), prose(400, 9), prose(90, 2), prose(70, 5), prose(400)]
    ids = [3, 7, 7, None, None]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    rows = near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, rows))) == ["(3, 3)", "(7, 7)", "(7, 7)", "(None, 3)", "(None, None)"]


def test_stage_keeps_one_row_of_each_group_whatever_the_ids(spark):
    texts = [prose(400), prose(400, 9), prose(90, 2), prose(70, 5), prose(400), prose(70, 5)]
    docs = spark.createDataFrame([(i, t, {"k": 1}) for i, t in zip([3, 7, 7, None, None, None], texts)], "doc_id long, text string, meta map<string,int>")
    kept = drop_near_duplicates(docs).collect()
    assert sorted((row.text, row.doc_id) for row in kept) == sorted([(texts[0], 3), (texts[1], 7), (texts[2], 7), (texts[3], None)])


def test_one_document_of_each_group_stays(spark):
    texts = [prose(400), prose(401), prose(400, 9), None, "", prose(400)]
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 3]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
