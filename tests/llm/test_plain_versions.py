"""Operators against slow versions that try everything."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from routewise.llm.edit_fingerprints import likeness, order_minhash
from routewise.llm.license_scan import LICENCE_NOTICES, scan_licences
from routewise.llm.mixing import _quotas
from routewise.llm.quality import _Words, fit_quality, labelled_sample, score_quality, term_weights
from tests.llm.rows import documents, prose


def test_blocks_go_to_the_highest_quotient_one_by_one(spark):
    pick = random.Random(4)
    for sources in (1, 3, 40):
        targets = {f"s{i:02d}": float(pick.choice([0, 10, 500, 500, pick.randint(1, 90_000)])) for i in range(sources)}
        seats = Counter(dict.fromkeys(targets, 0))
        for _ in range(round(sum(targets.values()) / 32)):
            seats[min(targets, key=lambda s: (-targets[s] / (2 * seats[s] + 1), s))] += 1
        table = spark.createDataFrame([(s, 1, t) for s, t in targets.items()], "source string, source_size long, target double")
        assert {row.source: row.quota // 32 for row in _quotas(table, 32).collect()} == dict(seats)


def shingles(text):
    words = [re.sub(r"^[^\w]+|[^\w]+$", "", word).lower() for word in text.split()]
    words = [word for word in words if word]
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def contained(text):
    """Licences of which some stretch of the text, twice as long as the notice, holds 80 %."""
    found, own = set(), shingles(text)
    for name, notice in LICENCE_NOTICES:
        template = set(shingles(notice))
        numbered = {s for s in template if any(map(str.isdigit, "".join(s)))}
        for start in range(len(own) if template else 0):
            held = template & set(own[start : start + 2 * len(template)])
            if len(held) >= 0.8 * len(template) and (not numbered or held & numbered):
                found.add(name)
                break
    return found


def test_licences_are_those_that_stand_in_the_text(spark):
    # Notices with up to a few words changed, so that some keep 80 % of their shingles and others do not.
    pick, texts = random.Random(9), []
    long_notices = [notice for _, notice in LICENCE_NOTICES if len(notice.split()) >= 5]
    for notice in long_notices:
        for changes in range(4):
            words = notice.split()
            for _ in range(changes):
                words[pick.randrange(len(words))] = "changed"
            texts.append(f"{prose(pick.randint(0, 30))} {' '.join(words)} {prose(20, 3)}")
    short = {name for name, notice in LICENCE_NOTICES if len(notice.split()) < 5}
    for row in scan_licences(documents(spark, texts)).collect():
        found = set(filter(None, row.licences.split(",")))
        assert found - short == contained(texts[row.doc_id]) - short, texts[row.doc_id]


def test_scores_are_votes_over_all_neighbours(spark):
    texts = [prose(20 + i, i) if i % 2 else prose(20 + i, i).upper() + "!" for i in range(80)] + ["", "a b"]
    docs = documents(spark, texts)
    model = fit_quality(labelled_sample(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")))
    dot = lambda a, b: sum(float(x) * float(y) for x, y in zip(a, b))
    for row in score_quality(docs, model).collect():
        terms = term_weights(texts[row.doc_id], _Words()) * model.weights
        own = [dot(terms, direction) for direction in model.directions.T]
        length = dot(own, own) ** 0.5
        near = sorted(((dot(own, other) / length, label) for other, label in zip(model.sample, model.labels)), reverse=True)[:15]
        votes = [(max(0, cosine) ** 8 + 1e-6, label) for cosine, label in near]
        assert row.score == pytest.approx(sum(vote * label for vote, label in votes) / sum(vote for vote, _ in votes), abs=0.02)


def plain_order_minhash(text):
    """For each of 64 bins, the two smallest numbered runs in text order, by a loop over all runs."""
    seen, bins = Counter(), defaultdict(list)
    for at in range(len(text) - 7):
        run = text[at : at + 8]
        value = int.from_bytes(hashlib.blake2b(f"{run}|{seen[run]}".encode(), digest_size=8).digest())
        seen[run] += 1
        bins[value >> 58].append((value, at))
    return {number: [value for value, _ in sorted(sorted(found)[:2], key=lambda pair: pair[1])] for number, found in bins.items()}


def test_likeness_is_that_of_a_plain_loop_over_runs():
    # The hashes differ, so single estimates scatter; their means over many edits must not.
    pick, found, expected = random.Random(7), [], []
    for _ in range(150):
        words = [pick.choice(["alder", "birch", "cedar", "elm"]) + str(pick.randrange(300)) for _ in range(300)]
        at, moved = sorted(pick.sample(range(300), 2))
        edited = words[moved:] + words[:at] + [f"new{n}" for n in range(pick.randrange(200))] + words[at:moved]
        a, b = " ".join(words), " ".join(edited)
        found.append(likeness(order_minhash(a), order_minhash(b)))
        own, other = plain_order_minhash(a), plain_order_minhash(b)
        expected.append((sum(own.get(n) == other.get(n) for n in own | other) / len(own | other)) ** 0.5)
    assert mean(found) == pytest.approx(mean(expected), abs=0.015)
    assert mean(abs(x - y) for x, y in zip(found, expected)) < 0.1
