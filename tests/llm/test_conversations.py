"""Conversation repair against trying every edit, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tardy.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
BLANKS = " \t\n\x0b\x0c\r"


def edited_turns(turns, edits):
    """Roles and texts after ``edits``, or None if they can't be made or leave wrong roles."""
    out, left = [], iter(turns)
    for edit in edits:
        role, text, fault = ("", "", None) if edit == "I" else next(left)
        if edit == "D":
            continue
        if fault in ("blank", "duplicate"):
            return None
        if edit in "IR":
            role = "user" if not out or out[-1][0][0] in "sa" else "assistant"
        out.append((role, text))
        if role[:1] not in ("s", "u", "a"):
            return None
    return out if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)) else None


def cheapest(turns):
    """Cost, audit and turns of the best repair, by trying all edits with up to two insertions."""
    found = []
    gaps = ["", "I", "II"]
    for parts in itertools.product(*[[g + e for g in gaps for e in "DKR"] for _ in turns], gaps):
        edits = "".join(parts)
        out = edited_turns(turns, edits)
        if out is not None:
            kept = [e for e in edits if e != "I"]
            cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in edits) + sum(
                t[2] == "truncated" and e != "D" for t, e in zip(turns, kept))
            found.append((cost, edits, out))
    return min(found)


def expected_report(rows):
    """The report of one conversation, computed plainly."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    turns, seen = [], set()
    for _, _, role, text in rows:
        end = text.rstrip(BLANKS)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, _, _ in rows if known}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit, out = cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_rows():
    dice = random.Random(4)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "Why?\n ", "cut short", " \t", "", None, "No!", "é. ", "a\x1f"]
    return [(conv, dice.choice([None, *range(6)]), dice.choice(roles[:5] if conv % 3 else roles),
             dice.choice(texts), "x") for conv in range(150) for _ in range(dice.randint(1, 4))]


@pytest.mark.parametrize("piece_turns", [10_000, 2])
def test_report_matches_trying_every_edit(spark, made_rows, piece_turns):
    rows = made_rows + [(None, 1, "user", "No conversation.", None)]
    report = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_turns)
    found = {r[0]: tuple(r[1:]) for r in report.collect()}
    grouped = itertools.groupby(made_rows, key=lambda r: r[0])
    assert found == {conv: expected_report(list(part)) for conv, part in grouped}


def test_repaired_turns_alternate(spark, made_rows):
    out = conversations.repair_turns(spark.createDataFrame(made_rows, SCHEMA)).collect()
    roles = {}
    for r in sorted(out, key=lambda r: (r["conv_id"], r["position"])):
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert all(re.fullmatch("s?(ua)+", x) for x in roles.values()) and len(roles) > 50


def test_pieces_of_a_long_conversation_join_up():
    dice = random.Random(1)
    for _ in range(200):
        turns = "".join(dice.choice("suaxSUAD") for _ in range(40))
        cuts = [0, *sorted(dice.sample(range(1, 40), 3)), 40]
        pieces = [conversations.piece_repairs(turns[a:b], "-sua") for a, b in zip(cuts, cuts[1:])]
        cost, path = conversations.choose([[r[:4] for r in piece] for piece in pieces])
        audit = "".join(next(r[4] for r in piece if r[:2] == step) for piece, step in zip(pieces, path))
        assert (cost, audit + conversations.CLOSING[path[-1][1]]) == conversations.whole_repair(turns)


def test_colliding_hashes_do_not_mix_audits(monkeypatch):
    monkeypatch.setattr(conversations.Audits, "MODULUS", 7)
    audits = conversations.Audits()
    texts = ["".join(x) for n in range(5) for x in itertools.product("DIK", repeat=n)]
    nodes = []
    for text in texts:
        node = 0
        for letter in text:
            node = audits.extend(node, letter)
        nodes.append(node)
    assert [audits.text(n) for n in nodes] == texts
    for (a, x), (b, y) in itertools.product(zip(nodes, texts), repeat=2):
        assert (audits.compare(a, b) < 0) == (x < y)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(empty).count() == 0
    assert conversations.repair_turns(empty).count() == 0
