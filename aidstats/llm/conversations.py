"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or one system turn at most followed by pairs of
a user's and an assistant's turn.  Each row is kept, gets another role or is
deleted, and turns without text may be inserted.  The edits are found by a
depth-first search with branch and bound; see :func:`search`.

Rows are taken in the order of their turn, those without one first and rows of
the same turn by role and text.  A null role or text is read as one blank.
Each conversation is put together from its rows in one task, so it has to fit
there; other columns are not read.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits, and of a truncated row that stays.
KEEP, CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Rows that are searched at a time.
BLOCK = 256
#: Blanks of ASCII; a text with nothing else is blank.
BLANKS = " \t\n\v\f\r"
#: What may follow: by the last role so far ("" at the start), each role and what it leads to.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: What the repaired conversation may end with, and the role that an edit can bring in.
ENDS = ("", "a")
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Faults of a row, by their first letters; ``.`` is none.
BLANK, DUPLICATE, CUT, SOUND = "bdt."


def _choices(row: str, last: str) -> list[tuple[str, int, str]]:
    """The edits that use up a row (its role's initial and its fault) after ``last``: letter, cost and the new last role."""
    role, fault = row
    found = [("D", DELETE, last)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        if role in FOLLOWS[last]:
            found.append(("K", KEEP + extra, role))
        found.append(("R", CHANGE_ROLE + extra, WANTED[last]))
    return found


def _suffix_bounds(rows: tuple[str, ...], ends: tuple[str, ...]) -> list[dict[str, float]]:
    """The least that the rows from each one on can cost, by the last role before them."""
    bound = {last: 0 if last in ends else math.inf for last in FOLLOWS}
    bounds = []
    for row in (None, *reversed(rows)):
        if row:
            bound = {last: min(cost + bounds[-1][after] for _, cost, after in _choices(row, last)) for last in FOLLOWS}
        for _ in FOLLOWS:  # turns inserted before the row
            bound = {last: min(least, INSERT + bound[WANTED[last]]) for last, least in bound.items()}
        bounds.append(bound)
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def search(rows: tuple[str, ...], first: str, ends: tuple[str, ...]) -> tuple[float, str]:
    """Cheapest edits of some rows after the role ``first`` that lead to one of ``ends``; infinite cost if there are none.

    The search goes depth first with an explicit stack.  A node is a number of
    rows used up and the last role, a prefix the edits that led there.  A
    prefix is given up if its cost and the bound for the rest can't beat the
    best whole answer so far, or if its node was reached by a better one.
    When the stack is empty the best answer is proved.
    """
    bounds = _suffix_bounds(rows, ends)
    best: tuple[float, str] = (math.inf, "")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, "", 0, first)]
    while stack:
        cost, edits, at, last = stack.pop()
        least = cost + bounds[at][last]
        hopeless = least > best[0] or least == math.inf or (least == best[0] and edits > best[1])
        if hopeless or reached.get((at, last), (math.inf, "")) <= (cost, edits):
            continue
        reached[at, last] = cost, edits
        if at == len(rows) and last in ends:
            best = min(best, (cost, edits))
        steps = [(cost + INSERT, edits + "I", at, WANTED[last])]
        if at < len(rows):
            steps += [(cost + price, edits + letter, at + 1, after) for letter, price, after in _choices(rows[at], last)]
        # The most promising step is taken next, so that a good answer is known early.
        stack += sorted(steps, key=lambda s: (s[0] + bounds[s[2]][s[3]], s[1]), reverse=True)
    return best


def cheapest_edits(rows: tuple[str, ...], block: int = BLOCK) -> tuple[int, str]:
    """Cost and letters (Keep, Role, Delete, Insert) of the cheapest edits; of several the first in ASCII order.

    Long conversations are searched in blocks, each from every role that the
    block before may end with, so the work grows with the number of rows.
    """
    table: dict[str, tuple[float, str]] = {"": (0, "")}
    while len(rows) > block:
        found = {last: min((table[first][0] + cost, table[first][1] + edits) for first in table for cost, edits in [search(rows[:block], first, (last,))])
                 for last in FOLLOWS}
        table, rows = {last: way for last, way in found.items() if way[0] < math.inf}, rows[block:]
    cost, edits = min((way[0] + cost, way[1] + edits) for first, way in table.items() for cost, edits in [search(rows, first, ENDS)])
    return int(cost), edits


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, a duplicate of an earlier row, cut off before a sentence's end, or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].strip(BLANKS)
        found.append(BLANK if not text else DUPLICATE if turn in seen else CUT if text[-1] not in ".!?" else SOUND)
        seen.add(turn)
    return found


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired conversation."""
    out, last, rows = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[WANTED[last]]
        out.append((role, text))
        last = role[0]
    return out


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and the repaired turns.

    ``gaps`` counts the turn numbers that lack between the first and the last,
    ``illegal`` the neighbours whose roles can't follow each other.  ``turns``
    holds the repaired (role, text) in order.
    """
    blank = F.lit(" ")
    row = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text"))
    whole = df.groupBy(F.col(conversation).alias("_conversation")).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    kind = df.schema[conversation].dataType.simpleString()
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def mend(batches):
        for batch in batches:
            columns: list[list] = [[] for _ in range(8)]
            for rows in batch.column("_rows").to_pylist():
                said = [(r["role"], r["text"]) for r in rows]
                found = faults(said)
                initials = [r[:1] or " " for r, _ in said]
                numbers = {r["turn"] for r in rows} - {None}
                cost, edits = cheapest_edits(tuple(map("".join, zip(initials, found))))
                values = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count(BLANK), found.count(DUPLICATE), found.count(CUT),
                          sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))), cost, edits,
                          [{"role": r, "text": t} for r, t in apply_edits(said, edits)])
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = [pa.int64()] * 6 + [pa.string(), turns]
            yield pa.RecordBatch.from_arrays([batch.column("_conversation"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                             [conversation, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])

    return whole.mapInArrow(mend, f"`{conversation}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                  "cost long, audit string, turns array<struct<role string, text string>>")
