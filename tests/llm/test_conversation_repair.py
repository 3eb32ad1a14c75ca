"""Conversation repair, compared with a search over all repairs of made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tessera.llm.conversation_repair import conversation_audits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def cheapest(turns):
    """(cost, audit, repaired text) by trying repairs in order of cost, then letters."""
    rows, seen = [], set()
    for role, text in turns:
        drop = not text.strip(" \t\n\x0b\f\r") or (role, text) in seen
        rows.append((role, text, drop, text.rstrip(" \t\n\x0b\f\r")[-1:] not in (".", "!", "?")))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, roles, out = heapq.heappop(heap)
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(out)
        if (k, roles[-1:]) in done:
            continue
        done.add((k, roles[-1:]))
        ways = [(3, "I", k, name, "") for name in ("user", "assistant")]
        if k < len(rows):
            role, text, drop, open_end = rows[k]
            heapq.heappush(heap, (cost + 4, audit + "D", k + 1, roles, out))
            if not drop:
                ways.append((3 * open_end, "K", k + 1, role, text))
                ways += [(3 + 3 * open_end, "R", k + 1, name, text) for name in ("user", "assistant")]
        for price, letter, after, role, text in ways:
            if re.fullmatch("s?(ua)*u?", roles + (role[:1] or "?")):
                heapq.heappush(heap, (cost + price, audit + letter, after, roles + role[0], (*out, f"{role}:{text}")))


def test_finds_the_least_of_the_cheapest_repairs(spark):
    pick = random.Random(8)
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Hello.", "Why?", "unfinished", "", " \n", "Done! ", "été.", "No."]  # made up for the test
    talks = {
        k: [(pick.choices(roles, [6, 6, 2, 1, 1])[0], pick.choice(texts) + pick.choice(["", f"{n}."])) for n in range(size)]
        for k, size in enumerate([*range(1, 9)] * 12 + [300])
    }
    rows = [(k, n, *turn) for k, turns in talks.items() for n, turn in enumerate(turns)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for k, turns in talks.items():
        cost, audit, text = cheapest(turns)
        assert (found[k].cost, found[k].audit) == (cost, audit)
        assert found[k].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    # Made-up turns: a system turn, a gap, a repeated row, a null, and a reply without its question.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 4, "assistant", "Hello."),
        (1, 5, "assistant", "Still there"),
        (2, None, None, None),
        (3, 2, "assistant", "Yes."),
        (None, 0, "user", "Who am I?"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS audit", "0 AS digest")
    audits = conversation_audits(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found[1] == (2, 0, 1, 1, 2, 8, "KKDKD")
    assert found[2] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI")
    repaired = sorted(map(tuple, repaired_turns(turns, audits).where("conv_id > 1 or conv_id is null").collect()), key=str)
    assert repaired == [
        (3, 0, "user", "", "I"),
        (3, 1, "assistant", "Yes.", "K"),
        (None, 0, "user", "Who am I?", "K"),
        (None, 1, "assistant", "", "I"),
    ]
    assert {r.conv_id for r in repair_report(turns).collect()} == {1, 2, 3, None}
    assert repair_report(turns.limit(0)).count() == 0
