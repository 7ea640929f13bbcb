"""Repair of conversations against a search through whole edit strings. All chat rows here are made up."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tributary.llm.turns import cheapest_edits, edited, judged, repair_report

FOLLOWING = {"": "us", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_brute_force(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", "")], set()
    while True:
        cost, audit, i, last, told = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        fits = FOLLOWING[last]
        options = [(3, "I", 0, x, f"{NAMES[x]}:\n") for x in fits if x in NAMES]
        if i < len(rows):
            _, role, text = rows[i]
            options.append((4, "D", 1, last, ""))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                options += [(3 + more, "R", 1, x, f"{NAMES[x]}:{text}\n") for x in fits if x in NAMES]
                if role[:1] and role[:1] in fits:
                    options.append((more, "K", 1, role[:1], f"{role}:{text}\n"))
        for more, edit, step, x, line in options:
            heapq.heappush(heap, (cost + more, audit + edit, i + step, x, told + line))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(told[:-1].encode()).hexdigest()


@pytest.fixture(scope="module")
def chats():
    rng, found = random.Random(4), []
    roles = ["user", "assistant", "system", "tool", None]
    for conversation in [*range(400), None]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choice(["yes.", "no", "why?", " \n", "", None, "so!\n", "é…", f"{turn}.", f"{turn}"])
            found += [(conversation, rng.choice([turn, turn, turn, None, turn + 2]), rng.choices(roles, (5, 5, 2, 1, 1))[0], text)] * rng.choice([1, 1, 1, 2])
    # Two long conversations, which several tasks work on: one without faults, one full of them.
    found += [(1001, k, roles[k % 2], f"{k}.") for k in range(6000)]
    return found + [(1000, k, rng.choices(roles, (5, 5, 1, 1, 1))[0], rng.choice([f"{k}.", f"{k}", "", "yes."])) for k in range(6000)]


def in_order(rows):
    found = defaultdict(list)
    for conversation, turn, role, text in rows:
        found[conversation].append((turn, role or "", text or ""))
    return {c: sorted(held, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, held in found.items()}


def test_repairs_equal_brute_force(spark, chats):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = judged(spark, spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"))
    assert rows.filter("conversation = 1000").selectExpr("count(DISTINCT shiftright(place, 33))").first()[0] > 1
    found = repair_report(spark, spark.createDataFrame(chats, "conv_id long, turn long, role string, text string"))
    assert found.columns == ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {c: by_brute_force(held) for c, held in in_order(chats).items()}


def test_edits_tell_what_became_of_each_row(spark):
    rows = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", ""), (1, 3, "user", "Bye.")], "conv_id long, turn int, role string, text string")
    rows = judged(spark, rows)
    found = edited(rows, cheapest_edits(spark, rows)).orderBy("place", "step")
    told = [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("D", "user", ""), ("K", "user", "Bye."), ("I", "assistant", "")]
    assert [tuple(r) for r in found.select("edit", "role", "text").collect()] == told


def test_no_rows(spark):
    assert repair_report(spark, spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
