import hashlib
from statistics import mean

from routewise.llm.edit_fingerprints import fingerprint_edits, likeness, order_minhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_edited_texts_follow_the_next_document(spark):
    texts = ODD_TEXTS + [prose(200, 11 * i) for i in range(40)]
    rows = {row.doc_id: row for row in fingerprint_edits(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == order_minhash(text).astype(">u2").tobytes().hex()
        assert rows[i].near_edited == likeness(order_minhash(text), order_minhash(edited))
        assert rows[i].near_next == likeness(order_minhash(text), order_minhash(following))


def test_likeness_falls_with_edits_and_with_order():
    text = prose(800)
    own, words = order_minhash(text), text.split()
    assert likeness(own, order_minhash(text)) == 1
    shares = [likeness(own, order_minhash(" ".join(words[: 800 - n]) + prose(n, 50))) for n in (8, 80, 400, 800)]
    assert shares == sorted(shares, reverse=True) and shares[0] > 0.8 and shares[-1] < 0.5
    turned = mean(likeness(own, order_minhash(" ".join(words[k:] + words[:k]))) for k in (300, 400, 500))
    assert turned < 0.9


def test_single_and_no_document(spark):
    row = fingerprint_edits(documents(spark, ["a lonely text"])).first()
    assert row.near_next == 1
    assert fingerprint_edits(documents(spark, [])).collect() == []
