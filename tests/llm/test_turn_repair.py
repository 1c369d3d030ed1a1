"""Repairs against brute force over all edit sequences. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import Counter

from callboard.llm import turn_repair as R

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost int, audit string"


def brute(rows, most=3):
    """Cheapest edits of (initial, fault) pairs by trying every sequence with up to ``most`` inserted turns."""
    best = None

    def walk(i, roles, cost, letters, left):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(filter(None, (best, (cost, letters))))
        if left:
            for role in "ua":
                walk(i, roles + role, cost + 2, letters + "I", left - 1)
        if i < len(rows):
            role, fault = rows[i]
            walk(i + 1, roles, cost + 3, letters + "D", left)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                walk(i + 1, roles + role, cost + more, letters + "K", left)
                for new in "ua":
                    walk(i + 1, roles + new, cost + 2 + more, letters + "R", left)

    walk(0, "", 0, "", most)
    return best


def outline(rows):
    return bytes(4 * "xsua".index(role) + ["", "blank", "duplicate", "truncated"].index(fault) for role, fault in rows)


def test_repairs_match_brute_force():
    turns = list(itertools.product("xsua", ("", "blank", "truncated")))
    for n in range(3):
        for rows in itertools.product(turns, repeat=n):
            assert R.cheapest_repair(outline(rows)) == brute(rows), rows
    rng = random.Random(1)
    for _ in range(40):
        rows = rng.choices(turns, k=rng.randint(3, 5))
        assert R.cheapest_repair(outline(rows)) == brute(rows), rows


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(2)
    rows = [(rng.choice("xsua"), rng.choice(("", "", "blank", "truncated"))) for _ in range(20_000)]
    cost, letters = R.cheapest_repair(outline(rows))
    assert len(letters) - letters.count("I") == len(rows)
    # Repairing both halves apart is also a repair.
    half = [(r, f) for r, f in rows[10_000:]]
    assert cost <= R.cheapest_repair(outline(rows[:10_000]))[0] + R.cheapest_repair(outline(half))[0] + 3


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(((role or "x")[:1] if (role or "x")[:1] in "sua" else "x", fault))
    return found


def test_report_matches_a_plain_walk(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut of", "", " \n", None, "Why? \t", "a\nb."]
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(0, 5)):
            for _ in range(rng.choice((1, 1, 1, 2))):
                rows.append((conv, rng.choice((turn, turn, turn, 2 * turn, None)), rng.choice(("user", "assistant", "system", "tool", None)), rng.choice(texts), 1, "x"))
    rows += [(None, 0, "user", "Who?", 1, "x"), (None, 1, "assistant", "Me.", 1, "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*range(41), None]], "conv_id bigint")
    found = {r.conv_id: r for r in R.report(frame, ids).collect()}
    assert len(found) == 42
    low = lambda value: (value is not None, value or 0 if not isinstance(value, str) else value)
    for conv in [*range(41), None]:
        own = sorted((r[1:4] for r in rows if r[0] == conv), key=lambda r: (low(r[0]), (r[1] is not None, r[1] or ""), (r[2] is not None, r[2] or "")))
        codes, r = faults(own), found[conv]
        cost, audit = brute(codes, 4)
        count = Counter(f for _, f in codes)
        turns = [t for t, _, _ in own if t is not None]
        assert (r.blank, r.duplicate, r.truncated) == (count["blank"], count["duplicate"], count["truncated"])
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(codes, codes[1:]))
        assert (r.cost, r.audit) == (cost, audit)
        lines, left = [], iter(own)
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(left)[1:]
            if letter != "D":
                before = lines[-1][0] if lines else ""
                lines.append((role if letter == "K" else "assistant" if before == "user" else "user", text))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in lines).encode()).hexdigest()


def test_empty_table(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert R.diagnose(frame).count() == 0 and R.report(frame, frame).count() == 0
