import hashlib
import random
import re
import time
from itertools import product

from routewise.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, report int"


def plain_repairs(roles, faults):
    """Every repair with at most two inserted turns in each gap: (cost, letters, repaired initials)."""
    inserts = [("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]
    found = {("", ""): 0}
    for role, fault in [*zip(roles, faults), (None, None)]:
        extra = 5 if fault == "truncated" else 0
        edits = [("D", "", 2)]
        if role is None:
            edits = [("", "", 0)]
        elif fault not in ("blank", "duplicate"):
            edits += [("K", role, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        found = {
            (letters + i + e, out + more + kept): cost + a + b
            for (letters, out), cost in found.items()
            for (i, more, a), (e, kept, b) in product(inserts, edits)
            if re.fullmatch("s?(ua)*u?", out + more + kept)
        }
    return min((cost, letters) for (letters, out), cost in found.items() if re.fullmatch("(s?(ua)+)?", out))


def test_edits_are_the_cheapest():
    pick = random.Random(5)
    for _ in range(150):
        n = pick.randint(0, 5)
        roles = "".join(pick.choice("ssuuuaaax") for _ in range(n))
        faults = [pick.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(roles, faults) == plain_repairs(roles, faults)


def test_very_long_conversation():
    started = time.monotonic()
    assert cheapest_edits("ua" * 10_000, [None] * 20_000) == (0, "K" * 20_000)
    assert time.monotonic() - started < 60


def run(spark, rows):
    found = repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect()
    turns = sorted((r for r in found if r.place is not None), key=lambda r: (r.conv_id or -1, r.place))
    return turns, {r.conv_id: r.report for r in found if r.place is None}


def test_repaired_turns_and_reports(spark):
    # Made-up chats: a good one, one with every fault, odd values, and a null conversation.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 2, "assistant", "Hello. \n"),
        (2, 3, "user", "Why?"),
        (2, 3, "user", "Why?"),
        (2, 5, "assistant", " \t"),
        (2, 6, "assistant", "Because of"),
        (2, 9, "user", "Then this is another turn."),
        (2, 10, "assistant", "Fine."),
        (3, None, None, None),
        (3, None, "tool", ""),
        (None, 4, "user", "Alone."),
    ]
    turns, reports = run(spark, rows)
    by_conv = {}
    for row in turns:
        by_conv.setdefault(row.conv_id, []).append(row)
    assert [row.edit for row in by_conv[1]] == list("KKK") and reports[1].cost == reports[1].gaps == 0
    two = reports[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 1, 1, 1, 2)
    # The cut-off answer goes, and so does one of the questions.
    assert (two.cost, two.audit) == (8, "DDDDKK") and [row.turn for row in by_conv[2]] == [9, 10]
    assert (reports[3].gaps, reports[3].blank, reports[3].audit, 3 in by_conv) == (0, 2, "DD", False)
    assert reports[None].audit == "D" and reports[3].sha256 == hashlib.sha256(b"").hexdigest()
    for conv_id, found in by_conv.items():
        text = "\n".join(f"{row.role}:{row.text}" for row in found)
        assert reports[conv_id].sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert re.fullmatch("s?(ua)+", "".join(row.role[0] for row in found))


def test_inserted_and_reroled_turns(spark):
    rows = [(1, i, role, f"Line {i}.") for i, role in enumerate(["user", "user", "user", "assistant", "user"])]
    turns, reports = run(spark, rows)
    assert reports[1].audit == plain_repairs("uuuau", [None] * 5)[1]
    assert [row.role for row in turns] == ["user", "assistant"] * (len(turns) // 2)


def test_one_conversation_over_many_batches_and_no_rows(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        turns, reports = run(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(turns) == 5000 and reports[7].audit == "K" * 5000
    assert run(spark, []) == ([], {})
