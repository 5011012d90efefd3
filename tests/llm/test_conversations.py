"""Conversation repair against all possible edits of short made-up conversations."""

import itertools
import random
import re

from aidstats.llm.conversations import apply_edits, cheapest_edits, faults, repair

INSERTS = ["", "u", "a", "ua", "au"]


def every_repair(rows):
    """The cheapest (cost, letters) over all edits with at most two inserted turns at a place."""
    best = (10 ** 9, "")
    options = [[("D", 2, "")] + ([] if fault in "bd" else [("K", 5 * (fault == "t"), role), ("R", 1 + 5 * (fault == "t"), "u"), ("R", 1 + 5 * (fault == "t"), "a")])
               for role, fault in rows]
    for edits in itertools.product(*options):
        for inserted in itertools.product(INSERTS, repeat=len(rows) + 1):
            cost = sum(e[1] for e in edits) + 5 * sum(map(len, inserted))
            if cost > best[0]:
                continue
            roles = inserted[0] + "".join(e[2] + i for e, i in zip(edits, inserted[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, "I" * len(inserted[0]) + "".join(e[0] + "I" * len(i) for e, i in zip(edits, inserted[1:]))))
    return best


def test_edits_equal_exhaustive_search():
    rng = random.Random(2)
    for length in (0, 1, 2, 3):
        for _ in range(40 if length == 3 else 30):
            rows = tuple(rng.choice("suuaaax") + rng.choice("....tbd") for _ in range(length))
            assert cheapest_edits(rows) == every_repair(rows), rows


def test_blocks_give_the_same_edits():
    rng = random.Random(4)
    for length in (5, 17, 60, 400):
        rows = tuple(rng.choice("suuuaaa ") + rng.choice("......tbd") for _ in range(length))
        assert cheapest_edits(rows, 4) == cheapest_edits(rows, 10 ** 6)
    assert len(cheapest_edits(rows * 50)[1]) >= 20_000


def test_first_fault_counts():
    said = [("user", "Hi."), ("user", "Hi."), ("assistant", " \n"), ("assistant", " \n"), ("assistant", "Hi. "), ("user", "Well?  ")]
    assert faults(said) == list(".dbbt.")


def test_repaired_conversations(spark):
    # Made-up turns; extra columns, null turns, roles and texts, and a repeated row.
    rows = [(1, 0, "system", "Be kind.", 1), (1, 1, "user", "Hi.", 2), (1, 2, "assistant", "Hello.", 3),
            (2, 0, "user", "One.", 1), (2, 0, "user", "One.", 1), (2, 3, "user", "Two.", 1),
            (3, None, None, None, 1), (3, 5, "assistant", "So", 1), (4, None, "user", "x.", None), (4, None, "assistant", "y.", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repair(df).collect()}
    assert tuple(found[1])[1:8] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(found[2])[1:8] == (2, 0, 1, 0, 2, 3, "KDR") and [tuple(t) for t in found[2].turns] == [("user", "One."), ("assistant", "Two.")]
    assert tuple(found[3])[1:8] == (0, 1, 0, 1, 1, 4, "DD") and found[3].turns == []
    # Rows of the same turn stand by role.
    assert tuple(found[4])[1:8] == (0, 0, 0, 0, 0, 2, "RR")
    assert apply_edits([("user", "a.")], "KI") == [("user", "a."), ("assistant", "")]
    assert repair(df.limit(0)).count() == 0
