import hashlib
import random

import pytest

from lakeshore.llm import conversations
from lakeshore.llm.conversations import cheapest_edits, join_paths, repair_plans, repaired_digests, repaired_messages
from tests.llm.conftest import by_id

# Made-up messages; some are blank, some end in no full stop.
TEXTS = ["Hello there.", "What now?", "Go on", " \n", "", "Stop!\n ", "one, two", None]
ROLES = ["user", "assistant", "system", "tool", None]
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(messages):
    seen, found = set(), []
    for _, role, text in messages:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def repaired(messages, wrong):
    """Cost, audit and messages, by trying all edits message by message."""
    ways = {"": (0, "", [])}

    def insert(ways):
        for _ in range(2):
            for last, (cost, audit, out) in list(ways.items()):
                role = AFTER[last]
                way = (cost + 2, audit + "I", [*out, ({"u": "user", "a": "assistant"}[role], "")])
                ways[role] = min(ways.get(role, way), way)
        return ways

    insert(ways)
    for (_, role, text), fault in zip(messages, wrong):
        found = {}

        def offer(last, way):
            found[last] = min(found.get(last, way), way)

        for last, (cost, audit, out) in ways.items():
            offer(last, (cost + 3, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                more, to = int(fault == "truncated"), AFTER[last]
                offer(to, (cost + 2 + more, audit + "R", [*out, ({"u": "user", "a": "assistant"}[to], text)]))
                if role[:1] == to or (role[:1] == "s" and not last):
                    offer(role[:1], (cost + more, audit + "K", [*out, (role, text)]))
        ways = insert(found)
    return min(ways[k] for k in ("", "a") if k in ways)


def expected(rows):
    found = {}
    for conversation in {r[0] for r in rows}:
        own = [(t, role or "", text or "") for c, t, role, text in rows if c == conversation]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        wrong, turns = faults(own), {t for t, _, _ in own if t is not None}
        cost, audit, out = repaired(own, wrong)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        found[conversation] = {
            "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{f: wrong.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
            "cost": cost, "audit": audit, "out": out,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
        }
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, plan string").repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    found = []
    for conversation in range(150):
        for turn in range(rng.randint(1, 9)):
            if rng.random() < 0.9:
                row = (conversation, turn if rng.random() < 0.9 else None, rng.choice(ROLES if rng.random() < 0.3 else ROLES[:2]), rng.choice(TEXTS) if rng.random() < 0.5 else f"Text {rng.random()}.")
                found += [row] * rng.choice([1, 1, 1, 2])
    # One conversation with far more messages than the others.
    return found + [(500, k, rng.choice(ROLES[:2]), rng.choice([f"m{k}.", f"m{k}", "again."])) for k in range(900)]


def test_plans_and_digests_match_trying_all_edits(spark, rows, monkeypatch):
    monkeypatch.setattr(conversations, "PART_MESSAGES", 50)
    docs, want = table(spark, rows), expected(rows)
    plans = repair_plans(docs)
    found = by_id(repaired_digests(docs, plans), "conv_id")
    assert found == {c: {k: v for k, v in w.items() if k != "out"} | {"conv_id": c} for c, w in want.items()}
    messages = {}
    for r in sorted(repaired_messages(docs, plans).collect(), key=lambda r: (r.conv_id, r.place)):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert messages == {c: w["out"] for c, w in want.items() if w["out"]}


def test_parts_put_together_are_the_whole_search():
    rng = random.Random(2)
    for _ in range(200):
        codes = bytes(rng.choice([2, 3, 3, 2, 1, 0, 6, 7, 10]) for _ in range(rng.randint(2, 12)))
        cut = rng.randint(1, len(codes) - 1)
        parts = [{(a, b): path for a in range(4) for b in range(4) if (path := cheapest_edits(part, a, (b,)))} for part in (codes[:cut], codes[cut:])]
        whole = join_paths(parts)
        assert min(whole[0, end] for end in (0, 3) if (0, end) in whole) == cheapest_edits(codes, 0, (0, 3))


def test_missing_ids_and_no_rows(spark):
    found = repair_plans(table(spark, [(None, None, "user", "Hi."), (None, None, "user", "Hi."), (None, 3, None, None)])).collect()
    assert [(r.conv_id, r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in found] == [(None, 0, 1, 1, 8, "KDDI")]
    empty = table(spark, [])
    assert repaired_digests(empty, repair_plans(empty)).count() == 0
