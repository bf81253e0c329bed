"""Repair of damaged chat transcripts by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. Turns may be kept, given another role or deleted, and
missing turns may be inserted. A Viterbi search reads the turns in order and
keeps one survivor for each role that the repaired part may end in. As soon as
all survivors share their first edits, those are written out, so memory holds
only the turns that are still undecided, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# What a truncated turn costs if it stays.
TRUNCATED_COST = 3
MUST_GO = ("blank", "duplicate")
ROLES = {"u": "user", "a": "assistant"}
# Edits that complete a conversation, by the role it ends in so far ("": no turn yet).
ENDINGS = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}
# The most it can cost to go on from the first ending as one could from the second.
DETOURS = {("a", ""): 4, ("a", "s"): 0, ("a", "u"): 3, ("u", "a"): 3, ("u", "s"): 3, ("u", ""): 7,
           ("s", ""): 6, ("s", "u"): 3, ("s", "a"): 6, ("", "s"): 0, ("", "a"): 0, ("", "u"): 3}
BLANKS = r"\x20\x09-\x0D"


def price(edits: str) -> int:
    return sum(COSTS[e] for e in edits)


def options(end: str, initial: str, fault: str | None):
    """(new ending, cost, edits) for each way to deal with one turn after ``end``."""
    yield end, COSTS[DELETE], DELETE
    if fault in MUST_GO:
        return
    extra = TRUNCATED_COST if fault else 0
    if initial == "s" and not end:
        yield "s", extra, KEEP
    for role in ROLES:
        missing = INSERT if (role == "a") != (end == "u") else ""
        edits = missing + (KEEP if initial == role else REROLE)
        yield role, extra + price(edits), edits


@lru_cache(maxsize=None)
def advance(survivors: tuple, initial: str, fault: str | None) -> tuple:
    """Survivors after one more turn: (ending, cost, place of the survivor it extends, edits).

    Survivors stand in the order of their complete edit texts. All of them end
    with an edit of the same turn, so none is the beginning of another, and a
    tie between two is settled by their places without reading the texts again.
    Costs are relative, which leaves few different cases to remember.
    """
    best: dict[str, tuple] = {}
    for place, (end, cost) in enumerate(survivors):
        for new, more, edits in options(end, initial, fault):
            best[new] = min(best.get(new, (cost + more, place, edits)), (cost + more, place, edits))
    least = min(cost for cost, _, _ in best.values())
    # A survivor that another one can always undercut is given up.
    kept = [(place, edits, end, cost - least) for end, (cost, place, edits) in best.items()
            if not any(best[o][0] + DETOURS[o, end] < cost for o in best if o != end)]
    return tuple((end, cost, place, edits) for place, edits, end, cost in sorted(kept))


class Choice:
    """A node of the tree of edits: what was done with one turn, after which earlier choice."""

    __slots__ = ("before", "after", "end", "edits", "turn")

    def __init__(self, before: Choice | None, end: str, edits: str, turn):
        self.before, self.after, self.end, self.edits, self.turn = before, [], end, edits, turn
        if before is not None:
            before.after.append(self)


class Repair:
    """The search over one conversation. Each call returns the choices that became certain."""

    def __init__(self):
        self.root = Choice(None, "", "", None)
        self.survivors, self.last = (("", 0),), [self.root]

    def add(self, turn, initial: str, fault: str | None) -> list[Choice]:
        steps = advance(self.survivors, initial, fault)
        last = [Choice(self.last[place], end, edits, turn) for end, _, place, edits in steps]
        for choice in self.last:
            self._forget(choice)
        self.survivors, self.last = tuple((end, cost) for end, cost, _, _ in steps), last
        return self._certain()

    def finish(self) -> list[Choice]:
        """The remaining choices; turns that complete the conversation come last, without a source."""
        places = range(len(self.last))
        best = min(places, key=lambda i: (self.survivors[i][1] + price(ENDINGS[self.survivors[i][0]]), i))
        for place in places:
            if place != best:
                self._forget(self.last[place])
        closing = ENDINGS[self.last[best].end]
        if closing:
            Choice(self.last[best], "", closing, None)
        return self._certain()

    def _forget(self, choice: Choice) -> None:
        """Remove a choice that nothing follows, and those before it that only led there."""
        while not choice.after and choice.before is not None:
            choice.before.after.remove(choice)
            choice = choice.before

    def _certain(self) -> list[Choice]:
        found = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            found.append(self.root)
        return found


def with_faults(turns: DataFrame, key: str) -> DataFrame:
    """Add ``fault``: blank, duplicate (role and text seen earlier), truncated, or null."""
    earlier = Window.partitionBy(key, "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = turns.withColumn("copy", F.row_number().over(earlier))
    return rows.withColumn(
        "fault", F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))


def _rows(choices: list[Choice], key):
    """Output rows of decided choices; an inserted turn comes before the turn it was needed for."""
    for choice in choices:
        inserted = choice.edits.count(INSERT)
        if choice.turn is None:
            roles = ["user", "assistant"][-inserted:]
        else:
            roles = ["assistant" if choice.end == "u" else "user"] * inserted
        for role in roles:
            yield key, None, INSERT, None, None, role, ""
        if choice.turn is not None:
            number, role, text, fault = choice.turn
            edit = choice.edits[-1]
            new = {KEEP: role, REROLE: ROLES.get(choice.end), DELETE: None}[edit]
            yield key, number, edit, fault, role, new, text


def repair_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turn, edit, fault, source_role, role, text): every edit of the cheapest repair.

    ``edit`` is K (kept), R (given the role in ``role``), D (deleted, ``role`` is null) or
    I (inserted with empty text; ``turn``, ``fault`` and ``source_role`` are null). Of
    equally cheap repairs, the one whose edits come first as text is taken.

    ``turns`` has the columns ``turn``, ``role`` and ``text``; others are left out. Rows are
    read by turn, those without a number first, and rows with the same number by role and
    text. Null roles and texts count as empty, and empty texts are deleted. An
    empty table gives an empty result. Each conversation's edits come out in order in one
    partition: it is streamed through one task, never held whole.
    """
    kind = turns.schema[key].dataType
    rows = turns.select(key, F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = with_faults(rows, key).repartition(key).sortWithinPartitions(
        F.asc_nulls_first(key), F.asc_nulls_first("turn"), "role", "text", "copy")
    names = [key, "turn", "edit", "fault", "source_role", "role", "text"]

    def run(batches):
        repair, current, layout = None, None, None

        def out(rows):
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, f) for c, f in zip(columns, layout)], names)

        for batch in batches:
            held = [batch.column(c).to_pylist() for c in (key, "turn", "role", "text", "fault")]
            layout = [batch.column(key).type, pa.int64(), *[pa.string()] * 5]
            done = []
            for conversation, number, role, text, fault in zip(*held):
                if repair is None or conversation != current:
                    if repair is not None:
                        done.extend(_rows(repair.finish(), current))
                    repair, current = Repair(), conversation
                done.extend(_rows(repair.add((number, role, text, fault), role[:1], fault), current))
            yield out(done)
        if repair is not None:
            yield out(list(_rows(repair.finish(), current)))

    texts = "turn long, edit string, fault string, source_role string, role string, text string"
    return ordered.mapInArrow(run, f"`{key}` {kind.simpleString()}, {texts}")


class Report:
    """Running figures of one conversation's repair."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.text, self.started = hashlib.sha256(), False

    def add(self, turn, edit, fault, source_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != INSERT:
            initial = source_role[:1]
            if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED_COST * (edit != DELETE)
        if edit != DELETE:
            self.text.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_report(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """What :func:`repair_turns` found and did in each conversation, one row for each.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring roles that
    should not meet; ``audit`` lists the edits and ``repaired_sha256`` covers the repaired
    turns as ``role:text`` lines. It reads the edits in the order in which
    :func:`repair_turns` returns them, so both belong in one plan.
    """
    names = [key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches):
        report, current, kind = None, None, None

        def out(rows):
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            kind, done = batch.column(0).type, []
            for conversation, *edit in zip(*[c.to_pylist() for c in batch.columns]):
                if report is None or conversation != current:
                    if report is not None:
                        done.append((current, *report.row()))
                    report, current = Report(), conversation
                report.add(*edit)
            yield out(done)
        if report is not None:
            yield out([(current, *report.row())])

    counts = ", ".join(f"{n} long" for n in names[1:7])
    return repaired.mapInArrow(
        run, f"`{key}` {repaired.schema[key].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string")
