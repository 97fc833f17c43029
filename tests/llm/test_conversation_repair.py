"""Mended conversations against trying all edits. All turns are made up for the tests."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

import pytest

from churnkit.llm import conversation_repair as cr
from churnkit.llm.queries import repair_report

SCHEMA = "conv_id long, turn int, role string, text string, place string, cost string"


@cache
def tried(initials, faults):
    """The cheapest edits, found by trying every combination with up to two insertions in a gap."""
    gaps = [("", "", 0), ("I", "u", 3), ("I", "a", 3), *(("II", a + b, 6) for a, b in product("ua", repeat=2))]
    choices = []
    for initial, fault in zip(initials, faults):
        edits = [("D", "", 4)]
        if fault not in "bd":
            extra = 3 if fault == "t" else 0
            edits += [("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices += [gaps, edits]
    best = None
    for path in product(*choices, gaps):
        if re.fullmatch("(s?(ua)+)?", "".join(p[1] for p in path)):
            found = (sum(p[2] for p in path), "".join(p[0] for p in path))
            best = found if best is None else min(best, found)
    return best


def cheapest(paths):
    return min(paths[end] for end in cr.WHOLE if paths[end])


def test_equals_trying_all_edits():
    cases = [(i, f) for n in range(3) for i in product("suax", repeat=n) for f in product("-bt", repeat=n)]
    rng = random.Random(1)
    cases += [(rng.choices("suax", k=3), rng.choices("--dbt", k=3)) for _ in range(25)]
    for initials, faults in (("".join(i), "".join(f)) for i, f in cases):
        assert cheapest(cr.cheapest_edits(initials, faults)) == tried(initials, faults), (initials, faults)


def test_stretches_joined_equal_the_whole():
    rng = random.Random(2)
    for _ in range(100):
        initials, faults = "".join(rng.choices("suax", k=12)), "".join(rng.choices("---dbt", k=12))
        cut = rng.randrange(13)
        parts = cr.joined(cr.cheapest_edits(initials[:cut], faults[:cut]), cr.cheapest_edits(initials[cut:], faults[cut:]))
        assert parts == cr.cheapest_edits(initials, faults)


def plain(rows):
    """The report on one conversation, step by step."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(f"{len(r[1])}:{r[1]}:{r[2]}".encode()).digest()))
    turns = [t for t, _, _ in rows if t is not None]
    seen, faults = set(), ""
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    cost, audit = cheapest(cr.cheapest_edits("".join(i or "-" for i in initials), faults))
    out, left = [], list(rows)
    stays = len(audit) - audit.count("D")
    for letter in audit:
        role, text = ("", "") if letter == "I" else left.pop(0)[1:]
        if letter != "D":
            stays -= 1
            out.append(f"{role if letter == 'K' else ('user', 'assistant')[stays % 2 == 0]}:{text}")
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return gaps, *map(faults.count, "bdt"), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [2, 1000])  # two turns at a time make many stretches and several levels
def test_reports_equal_a_plain_calculation(spark, stretch):
    rng = random.Random(3)
    texts = ["Fine.", "Cut", "", " \n", "Really?  ", None, "é!", "x" * 50_000 + "."]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "tool", "", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 9))] for i in range(60)}
    talks[2**60 + 1] = [(t, ("user", "assistant")[t % 2], f"Turn {t // 3}{'.' * (t % 5 > 0)}") for t in range(300)]
    rows = [(i, *turn, "clash", "clash") for i, talk in talks.items() for turn in talk]
    ids = spark.createDataFrame([(i,) for i in [*talks, 777]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, stretch).collect()}
    assert found.pop(777) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found == {i: plain(talk) for i, talk in talks.items()}


def test_empty_table(spark):
    repairs, mended = cr.repair(spark.createDataFrame([(None, 1, "user", "Lost.", "", "")], SCHEMA))
    assert repairs.count() == 0 and mended.count() == 0
