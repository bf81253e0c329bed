"""Transcript repair against a search over all edits, and on odd conversations made up for the test."""

import hashlib
import itertools
import random

from cellpulse.llm.turn_repair import Repair, price, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def brute_force(turns):
    """(cost, edits) of the cheapest repair, by trying every edit and up to three insertions a place."""
    best = {("", 0): (0, "")}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    for initial, fault in [*turns, (None, None)]:
        for _ in range(3):
            for (end, n), (cost, edits) in list(best.items()):
                for role in set(follows[end]) & set("ua"):
                    new = (cost + 3, edits + "I")
                    best[role, n] = min(best.get((role, n), new), new)
        if initial is None:
            break
        moved = {}
        for (end, n), (cost, edits) in best.items():
            ways = [(end, 4, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                ways += [(initial, extra, "K")] if initial in follows[end] and initial else []
                ways += [(r, extra + 3, "R") for r in set(follows[end]) & set("ua")]
            for role, more, edit in ways:
                new = (cost + more, edits + edit)
                moved[role, n + 1] = min(moved.get((role, n + 1), new), new)
        best = moved
    return min(v for (end, _), v in best.items() if end in ("", "a"))


def search(turns):
    repair = Repair()
    choices = [c for i, (initial, fault) in enumerate(turns) for c in repair.add(i, initial, fault)]
    choices += repair.finish()
    edits = "".join(c.edits for c in choices)
    kept = sum(3 for c in choices if c.turn is not None and turns[c.turn][1] == "truncated" and c.edits[-1] != "D")
    return price(edits) + kept, edits


def test_search_finds_the_cheapest_and_first_edits():
    kinds = list(itertools.product(["s", "u", "a", "t"], [None, "truncated"])) + [("u", "blank"), ("a", "duplicate")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert search(turns) == brute_force(turns), turns
    draw = random.Random(3)
    for _ in range(400):
        turns = draw.choices(kinds, k=draw.randint(4, 14))
        assert search(turns) == brute_force(turns), turns


def test_sound_turns_are_decided_at_once():
    repair = Repair()
    waiting = 0
    for i in range(10_000):
        waiting += 1 - len(repair.add(i, "ua"[i % 2], None))
        assert waiting <= 2


def test_reports_of_made_up_conversations(spark):
    # Conversations made up for the test; the column "edit" clashes with one of the result.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 2, "assistant", "Hi.", "x"),
        (2, 0, "user", "One.", "x"), (2, 0, "user", "One.", "x"), (2, 4, "assistant", "cut o", "x"),
        (3, None, None, None, "x"), (3, None, "user", "Where?", "x"),
        (4, 1, "assistant", " \t", "x"),
        (5, 0, "user", "Long " * 50_000 + ".", "x"), (5, 1, "assistant", "Yes.", "x"),
    ]
    found = {r.conv_id: r for r in repair_report(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert [(found[i].audit, found[i].cost) for i in range(1, 6)] == [
        ("KKK", 0), ("KDK", 7), ("DKI", 7), ("D", 4), ("KK", 0)]
    assert (found[2].gaps, found[2].duplicate, found[2].truncated, found[2].illegal) == (3, 1, 1, 1)
    assert (found[3].gaps, found[3].blank, found[3].illegal) == (0, 1, 1)
    text = "system:Be kind.\nuser:Hello?\nassistant:Hi."
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"user:Where?\nassistant:").hexdigest()
    assert found[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
