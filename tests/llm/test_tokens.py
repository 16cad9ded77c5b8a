import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from routewise.llm.packing import Packer, pack_documents
from routewise.llm.queries import tokenizer_path
from routewise.llm.token_counts import chunks, count_tokens
from tests.llm.rows import ODD_TEXTS, documents, prose

SPECIAL = "a <|endoftext|>b<|endoftext|> <|endoftext|"
TEXTS = [*ODD_TEXTS, SPECIAL, " " * 300_000 + "x", "word" * 30_000, prose(9000) + "  \n\n x", SPECIAL * 2000]


@pytest.fixture(scope="module")
def exact():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(32_768, 256), (500, 20), (40, 1)])
def test_counts_equal_the_whole_text(spark, exact, chunk_chars, overlap):
    rows = count_tokens(documents(spark, TEXTS), tokenizer_path(), chunk_chars=chunk_chars, overlap=overlap).collect()
    assert {(row.doc_id, row.n_bytes, row.n_tokens) for row in rows} == {
        (i, len((text or "").encode()), len(ids)) for i, (text, ids) in enumerate(zip(TEXTS, exact))
    }
    assert len(rows) == len(TEXTS)


def test_chunks_of_random_texts(spark):
    pick = random.Random(3).choice
    texts = ["".join(pick([" ", "  ", "\n", "a", "B", "é", "'s", "12", "!", "漢", "。", "，", "½", "\u00a0"]) for _ in range(400)) for _ in range(60)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    found = count_tokens(documents(spark, texts), tokenizer_path(), chunk_chars=50, overlap=4).collect()
    assert {row.doc_id: row.n_tokens for row in found} == {i: len(tokenizer.encode(t).ids) for i, t in enumerate(texts)}


def test_packing_is_a_partition_of_all_ids(spark, exact):
    rows = pack_documents(documents(spark, TEXTS).repartition(3), tokenizer_path()).collect()
    documents_, sequences = {}, {}
    for row in rows:
        documents_.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for i, ids in enumerate(exact):
        pieces = sorted(documents_[i], key=lambda row: row.start)
        joined = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
        assert joined == [*ids, 0]
        assert [row.start for row in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {row.doc_tokens for row in pieces} == {len(ids) + 1}
    for pieces in sequences.values():
        pieces.sort(key=lambda row: row.offset)
        assert [row.offset for row in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        length = sum(row.length for row in pieces)
        assert length <= 1024 and length & (length - 1) == 0
    assert sum(sum(p.length for p in s) < 1024 for s in sequences.values()) <= 3 * 10


def test_documents_that_fit_stay_whole():
    pick = random.Random(1).randint
    lengths = [pick(1, 1024) if pick(0, 2) else pick(1025, 5000) for _ in range(3000)]
    packer = Packer(1024, 0)
    for doc_id, length in enumerate(lengths):
        packer.add(doc_id, np.full(length, doc_id, "<u4"))
    packer.finish()
    pieces = Counter(row[0] for row in packer.packed)
    assert sum(pieces[i] > 1 for i, length in enumerate(lengths) if length <= 1024) <= 20
    assert sum(row[2] for row in packer.packed) == sum(lengths) and len(packer.packed) < 3 * len(lengths)


def test_short_documents_fill_bins_where_there_are_no_long_ones():
    pick = random.Random(2).randint
    lengths = [pick(1, 1024) for _ in range(3000)]
    packer = Packer(1024, 0)
    for doc_id, length in enumerate(lengths):
        packer.add(doc_id, np.full(length, doc_id, "<u4"))
        assert len(packer.waiting) <= 64 and packer.stocked <= 33 * 1024
    packer.finish()
    pieces = Counter(row[0] for row in packer.packed)
    assert sum(n > 1 for n in pieces.values()) < 0.35 * len(lengths)
    sequences = Counter()
    for row in packer.packed:
        sequences[row[5]] += row[2]
    assert sum(sequences.values()) == sum(lengths) and sum(n < 1024 for n in sequences.values()) <= 10


def test_long_chinese_text_is_cut(spark):
    texts = ["他们在山上种了很多树。\n" * 30_000, "春天来了，大家都很高兴。" * 20_000]
    assert all(max(len(part) for _, part in chunks(text, 32_768, 256)) < 40_000 for text in texts)
    rows = count_tokens(documents(spark, texts), tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert {row.doc_id: row.n_tokens for row in rows} == {i: len(tokenizer.encode(text).ids) for i, text in enumerate(texts)}


def test_empty_tables(spark):
    assert count_tokens(documents(spark, []), tokenizer_path()).collect() == []
    assert pack_documents(documents(spark, []), tokenizer_path()).collect() == []
