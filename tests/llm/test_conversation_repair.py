"""Conversation repair against a search through all rows of edits. All turns are made up for the test."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from cumulus.llm import conversation_repair
from cumulus.llm.conversation_repair import Costs, Search, apply_audits, audit_conversations, repaired_digests

WHOLE = re.compile("(s?(ua)+)?")


def cheapest(turns, costs, insertions=3):
    """(cost, letters, roles) of the best edits of (initial, must_go, truncated), by trying all of them."""
    found = []

    def go(k, cost, letters, roles, left):
        if k == len(turns) and WHOLE.fullmatch(roles):
            found.append((cost, letters, roles))
        if left:
            for new in "ua":
                go(k, cost + costs.insert, letters + "I", roles + new, left - 1)
        if k < len(turns):
            initial, must_go, truncated = turns[k]
            more = costs.truncated if truncated else 0
            go(k + 1, cost + costs.delete, letters + "D", roles, left)
            if not must_go:
                go(k + 1, cost + costs.keep + more, letters + "K", roles + (initial or "?"), left)
                for new in "ua":
                    go(k + 1, cost + costs.rerole + more, letters + "R", roles + new, left)

    go(0, 0, "", "", insertions)
    return min(found)


@pytest.mark.parametrize("modulus", [conversation_repair.MODULUS, 3])
@pytest.mark.parametrize("costs", [Costs(), Costs(0, 1, 2, 1, 1), Costs(1, 1, 1, 1, 0), Costs(0, 3, 4, 2, 1)])
def test_search_equals_trying_all_edits_also_when_hashes_collide(monkeypatch, costs, modulus):
    monkeypatch.setattr(conversation_repair, "MODULUS", modulus)
    chance = random.Random(7)
    for _ in range(60):
        turns = [(chance.choice("suuaa x"), chance.random() < 0.15, chance.random() < 0.2) for _ in range(chance.randrange(5))]
        search = Search(costs)
        for turn in turns:
            search.turn(*turn)
        assert search.result() == cheapest(turns, costs, len(turns) + 2 if len(turns) < 3 else 3)[:2], turns


def test_long_ties_equal_comparing_whole_texts():
    chance = random.Random(11)
    turns = [(chance.choice("ua"), chance.random() < 0.2, False) for _ in range(1500)]
    costs, search = Costs(), Search(Costs())
    plain = {"": (0, "")}
    for initial, must_go, truncated in turns:
        search.turn(initial, must_go, truncated)
        new = defaultdict(list)
        for ending, (cost, letters) in plain.items():
            new[ending].append((cost + costs.delete, letters + "D"))
            if not must_go:
                other = "a" if ending == "u" else "u"
                new[other].append((cost + (costs.keep if initial == other else costs.rerole), letters + ("K" if initial == other else "R")))
        plain = {ending: min(options) for ending, options in new.items()}
    assert search.result() == min(v for e, v in plain.items() if e != "u")


def plain_figures(rows, costs=Costs()):
    """All columns for one conversation's (turn, role, text), in order."""
    rows = [(n, " " if r is None else r, " " if t is None else t) for n, r, t in rows]
    seen, marks, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = 0 if not bare else 1 if (role, text) in seen else 2 if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        marks.append((role[:1], fault in (0, 1), fault == 2))
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, roles = cheapest(marks, costs)
    lines, at, new = [], 0, iter(roles)
    for letter in audit:
        if letter != "D":
            initial = next(new)
            role = rows[at][1] if letter == "K" else {"u": "user", "a": "assistant"}[initial]
            lines.append((role, "" if letter == "I" else rows[at][2]))
        at += letter != "I"
    return (gaps, *counts, illegal, cost, audit), lines


def test_tables_with_nulls_ties_and_repeats(spark):
    chance = random.Random(3)
    texts = ["Hello there.", "What?", "so it", "", None, " \n", "Größe!  ", "x" * 50_000 + "."]
    rows = []
    for key in [None, *range(40)]:
        for n in range(chance.randrange(1, 5)):
            rows.append((key, None if n == 0 and chance.random() < 0.3 else 2 * n, chance.choice(["user", "assistant", "user", "assistant", "system", "", None]),
                         chance.choice(texts), "extra"))
    turns = spark.createDataFrame(chance.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, audit string")
    given = defaultdict(list)
    for key, *turn, _ in rows:
        given[key].append(turn)
    expected = {key: plain_figures(turns) for key, turns in given.items()}
    audits = audit_conversations(turns)
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == {key: figures for key, (figures, _) in expected.items()}
    repaired = defaultdict(list)
    for r in sorted(apply_audits(turns, audits).collect(), key=lambda r: r.position):
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {key: lines for key, (_, lines) in expected.items() if lines}
    assert dict(map(tuple, repaired_digests(turns, audits).collect())) == {
        key: sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest() for key, lines in repaired.items()}
    assert audit_conversations(turns.limit(0)).collect() == apply_audits(turns.limit(0), audits.limit(0)).collect() == []
