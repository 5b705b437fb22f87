"""Repairing the structure of conversations with the fewest edits.

A sound conversation has an optional system message, then user and assistant in turns. A
broken one is mended by edits along its messages: keep one, give it the other role, delete
it, or insert an empty one. How far the messages are read, and which role came last, are the
nodes of a lattice whose edges are the edits. The cheapest way through is searched from both
ends at once.

The search sees one byte per message. Messages are dealt to tasks in their order, so a very
long conversation takes many tasks. Each searches its parts from every role to every role,
and the parts are put together afterwards. Only a conversation's text has to pass through
one task, message by message, when the repaired conversation is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshore.llm.tables import WorkTables

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}

# The role that came last, by number; 0 is none. Other roles than these are 0 as well.
ROLES = ("", "system", "user", "assistant")
INITIALS = {"s": 1, "u": 2, "a": 3}
# The role that an edit may give after each role, and neighbours that need no edit.
NEXT = (2, 2, 3, 2)
SOUND = {(1, 2), (2, 3), (3, 2)}
ENDS = (0, 3)

# What is wrong with a message: cut off, or not to be kept.
TRUNCATED, UNFIT = 1, 2

PART_MESSAGES = 256
SPACE = " \t\n\x0b\x0c\r"

# Messages with the same turn are ordered by role and text: by its start, then its digest.
ORDER = ["turn", "role", "start", "digest"]

# From a role to a role: the cost and the edits, as initials.
Paths = dict[tuple[int, int], tuple[int, str]]

COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns"]
PART = ", ".join(["place long", "opening int", "closing int", "low long", "high long", *(f"{c} long" for c in COUNTS), "paths array<struct<first:int,end:int,cost:long,audit:string>>"])
PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def message_edits(code: int, last: int) -> list[tuple[str, int, int]]:
    """The edits of a message after the role ``last``: initial, cost and the role after it.

    A message is its role's number plus four times what is wrong with it."""
    fault, role = divmod(code, 4)
    found = [(DELETE, COSTS[DELETE], last)]
    if fault != UNFIT:
        found.append((REROLE, COSTS[REROLE] + fault, NEXT[last]))
        if role and (role == NEXT[last] or (role, last) == (1, 0)):
            found.append((KEEP, COSTS[KEEP] + fault, role))
    return found


FORWARD = [[message_edits(code, last) for last in range(4)] for code in range(12)]
BACKWARD = [[[(edit, cost, last) for last in range(4) for edit, cost, role in FORWARD[code][last] if role == after] for after in range(4)] for code in range(12)]
INSERTED = [[(INSERT, COSTS[INSERT], NEXT[last])] for last in range(4)]
UNINSERTED = [[(INSERT, COSTS[INSERT], last) for last in range(4) if NEXT[last] == after] for after in range(4)]


@lru_cache(1 << 16)
def cheapest_edits(codes: bytes, first: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits of ``codes`` that lead from role ``first`` to one
    of ``ends``; of equally cheap ones, the first in ASCII order. None if there is no way.

    Both searches settle nodes by cost, then by messages passed: edits without cost pass a
    message, so a node's best initials are known when its turn comes."""
    n = len(codes)
    settled: tuple[dict, dict] = {}, {}
    heaps = [(0, 0, "", first)], [(0, 0, "", end) for end in ends]
    least = float("inf")
    while heaps[0] or heaps[1]:
        tops = [h[0][0] if h else float("inf") for h in heaps]
        # Crossings that cost as much as the best one are all finished first.
        if sum(tops) > least:
            break
        back = tops[1] < tops[0] or (tops[0] == tops[1] and len(settled[1]) < len(settled[0]))
        cost, passed, edits, role = heappop(heaps[back])
        if (passed, role) in settled[back]:
            continue
        settled[back][passed, role] = cost, edits
        met = settled[not back].get((n - passed, role))
        if met:
            least = min(least, cost + met[0])
        steps = [(0, (UNINSERTED if back else INSERTED)[role])]
        if passed < n:
            steps.append((1, BACKWARD[codes[n - 1 - passed]][role] if back else FORWARD[codes[passed]][role]))
        for more, found in steps:
            for edit, extra, other in found:
                if (passed + more, other) not in settled[back]:
                    heappush(heaps[back], (cost + extra, passed + more, edit + edits if back else edits + edit, other))

    best = None
    for (passed, role), (cost, edits) in settled[0].items():
        steps = [("", 0, passed, role), *((*e[:2], passed, e[2]) for e in INSERTED[role])]
        if passed < n:
            steps += [(*e[:2], passed + 1, e[2]) for e in FORWARD[codes[passed]][role]]
        for edit, extra, at, other in steps:
            met = settled[1].get((n - at, other))
            if met and (best is None or cost + extra + met[0] <= best[0]):
                found = cost + extra + met[0], edits + edit + met[1]
                best = found if best is None else min(best, found)
    return best


def join_paths(parts: list[Paths]) -> Paths:
    """The cheapest paths through all parts in a row, put together in pairs."""
    while len(parts) > 1:
        joined = []
        for left, right in zip(parts[::2], parts[1::2]):
            both: Paths = {}
            for (first, middle), (cost, edits) in left.items():
                for (again, end), (more, rest) in right.items():
                    if again == middle and ((first, end) not in both or cost + more <= both[first, end][0]):
                        found = cost + more, edits + rest
                        both[first, end] = min(both.get((first, end), found), found)
            joined.append(both)
        parts = joined + parts[len(joined) * 2:]
    return parts[0]


def in_order(rows: DataFrame, *more: str | Column) -> DataFrame:
    """The columns that put messages in order, and ``more``. Null roles and texts are empty."""
    filled = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256))
    return filled.select("conv_id", "turn", "role", F.substring("text", 1, 100).alias("start"), digest.alias("digest"), *more)


def message_faults(rows: DataFrame, work: WorkTables) -> DataFrame:
    """The messages in short, and whether each is ``blank``, ``cut`` off or a ``later`` copy of an earlier turn's."""
    text = F.rtrim("text", F.lit(SPACE))
    messages = work.keep(in_order(rows, (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut")), "messages")
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    copies = messages.groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("same")).agg(F.count("*").alias("n"), F.min(turn).alias("first"))
    copies = work.keep(copies.where("n > 1").drop("n"), "copies")
    found = messages.join(copies, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")
    return found.select(*messages.columns, F.coalesce(turn > F.col("first"), F.lit(False)).alias("later"))


class Part:
    """Messages of one conversation that follow each other in one task."""

    def __init__(self, conversation: object, place: int, opens: bool) -> None:
        self.codes = bytearray()
        self.opens = opens
        self.found = {"conv_id": conversation, "place": place, "low": None, "high": None} | dict.fromkeys(COUNTS, 0)

    def add(self, turn: int | None, role: int, fault: str) -> None:
        found = self.found
        if fault:
            found[fault] += 1
        if self.codes:
            found["illegal"] += (self.codes[-1] % 4, role) not in SOUND
        if turn is not None:
            found["turns"] += found["high"] != turn
            found["low"], found["high"] = turn if found["low"] is None else found["low"], turn
        self.codes.append(role + 4 * (TRUNCATED if fault == "truncated" else UNFIT if fault else 0))

    def close(self, ends: bool) -> dict:
        """The part's counts, and its cheapest edits between all roles it may begin and end with."""
        codes = bytes(self.codes)
        ways = [(first, end) for first in ((0,) if self.opens else range(4)) for end in ([ENDS] if ends else [(k,) for k in range(4)])]
        found = [(first, end[0], cheapest_edits(codes, first, end)) for first, end in ways]
        paths = [{"first": first, "end": end, "cost": path[0], "audit": path[1]} for first, end, path in found if path]
        return self.found | {"opening": codes[0] % 4, "closing": codes[-1] % 4, "paths": paths}


def conversation_parts(messages: DataFrame) -> DataFrame:
    """The parts of every conversation; most conversations are one."""
    kind = messages.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count, part, before, out = TaskContext.get().partitionId(), 0, None, None, []
        for batch in batches:
            for conversation, blank, cut, later, *key in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "blank", "cut", "later", *ORDER))):
                new = part is None or conversation != part.found["conv_id"]
                if new or len(part.codes) == PART_MESSAGES:
                    if part:
                        out.append(part.close(ends=new))
                    # A task's first conversation may have begun in the task before.
                    part = Part(conversation, (task << 32) + count, opens=new and (count > 0 or task == 0))
                    count += 1
                    before = None if new else before
                # Copies within a turn follow each other.
                fault = "blank" if blank else "duplicate" if later or key == before else "truncated" if cut else ""
                part.add(key[0], INITIALS.get(key[1][:1], 0), fault)
                before = key
            if len(out) > 5000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if part:
            yield pa.RecordBatch.from_pylist([*out, part.close(ends=False)], schema)

    shape = f"conv_id {kind}, {PART}"
    schema = to_arrow_schema(StructType.fromDDL(shape))
    return messages.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER).mapInArrow(read, shape)


def plan_of(parts: list[dict]) -> dict:
    """Counts and cheapest edits of a whole conversation."""
    parts.sort(key=lambda p: p["place"])
    total = {c: sum(p[c] for p in parts) for c in COUNTS}
    turns = [p for p in parts if p["low"] is not None]
    total["turns"] -= sum(a["high"] == b["low"] for a, b in zip(turns, turns[1:]))
    total["illegal"] += sum((a["closing"], b["opening"]) not in SOUND for a, b in zip(parts, parts[1:]))
    whole = join_paths([{(p["first"], p["end"]): (p["cost"], p["audit"]) for p in part["paths"]} for part in parts])
    cost, audit = min(path for (first, end), path in whole.items() if first == 0 and end in ENDS)
    gaps = turns[-1]["high"] - turns[0]["low"] + 1 - total.pop("turns") if turns else 0
    return total | {"gaps": gaps, "cost": cost, "audit": audit}


def repair_plans(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, what is wrong with it, and how it is repaired.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. A message's first fault counts:
    ``blank`` (no text), ``duplicate`` (role and text came before) or ``truncated`` (doesn't end in
    a full stop, question or exclamation mark). ``gaps`` is the number of missing turns, and
    ``illegal`` that of neighbours whose roles don't follow each other. ``cost`` and ``audit``
    are those of the cheapest edits: keep (K, free), change the role (R, 2), delete (D, 3; a must
    for blank and duplicate messages), insert an empty message (I, 2); a truncated message
    that stays costs 1. Of equally cheap audits, the first in ASCII order is taken.

    Messages without turn come first. Those with the same turn are ordered by role and text.
    Null roles and texts are empty. Rows without ``conv_id`` are one conversation. Other columns
    are ignored. An empty table gives no rows."""
    work = WorkTables(rows.sparkSession, "conversations")
    parts = work.keep(conversation_parts(message_faults(rows, work)), "parts")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plans = [plan_of(parts) for parts in batch.column("parts").to_pylist()]
            columns = [pa.array([p[c] for p in plans], pa.string() if c == "audit" else pa.int64()) for c in PLAN]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *PLAN])

    whole = parts.groupBy("conv_id").agg(F.collect_list(F.struct(*[c for c in parts.columns if c != "conv_id"])).alias("parts"))
    return whole.mapInArrow(join, ", ".join([f"conv_id {kind}", *(f"{c} {'string' if c == 'audit' else 'long'}" for c in PLAN)]))


class Replay:
    """Applies a conversation's edits to its messages as they come, one after the other."""

    def __init__(self, audit: str) -> None:
        self.edits = iter(audit)
        self.last = 0

    def after(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of the repaired messages up to this one."""
        for edit in self.edits:
            if edit == DELETE:
                return
            self.last = INITIALS[role[0]] if edit == KEEP else NEXT[self.last]
            yield edit, role if edit == KEEP else ROLES[self.last], "" if edit == INSERT else text
            if edit != INSERT:
                return

    def rest(self) -> Iterator[tuple[str, str, str]]:
        """The messages inserted at the end."""
        return self.after("", "")


def with_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of each conversation in order, its plan ahead of them."""
    plan = F.struct(*PLAN)
    ahead = plans.select("conv_id", plan.alias("plan"))
    every = in_order(rows, "text").unionByName(ahead, allowMissingColumns=True)
    return every.repartition("conv_id").sortWithinPartitions("conv_id", F.col("plan").isNull(), *ORDER).select("conv_id", "role", "text", "plan")


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    ``plans`` comes from :func:`repair_plans` for the same rows."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, own, place = Replay(""), None, 0
        out: list[tuple] = []

        def take(found: Iterator[tuple[str, str, str]]) -> None:
            nonlocal place
            for message in found:
                out.append((own, place, *message))
                place += 1

        def listed() -> pa.RecordBatch:
            columns = [pa.array(c) for c in zip(*out)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "edit", "role", "text"])

        for batch in batches:
            for conversation, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "plan"))):
                if plan:
                    take(replay.rest())
                    replay, own, place = Replay(plan["audit"]), conversation, 0
                else:
                    take(replay.after(role, text))
            if out:
                yield listed()
        take(replay.rest())
        if out:
            yield listed()

    return with_plans(rows, plans).mapInArrow(apply, f"conv_id {kind}, place long, edit string, role string, text string")


def repaired_digests(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``, the digest of the repaired conversation written as lines
    of ``role:text``. A conversation's text is read once and never held."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    shape = ", ".join([f"conv_id {kind}", *(f"{c} {'string' if c == 'audit' else 'long'}" for c in PLAN), "repaired_sha256 string"])
    schema = to_arrow_schema(StructType.fromDDL(shape))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, found, digest, out = Replay(""), None, hashlib.sha256(), []
        started = False

        def read(messages: Iterator[tuple[str, str, str]]) -> None:
            nonlocal started
            for _, role, text in messages:
                digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
                started = True

        for batch in batches:
            for conversation, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "plan"))):
                if plan:
                    read(replay.rest())
                    if found:
                        out.append(found | {"repaired_sha256": digest.hexdigest()})
                    replay, found, digest, started = Replay(plan["audit"]), plan | {"conv_id": conversation}, hashlib.sha256(), False
                else:
                    read(replay.after(role, text))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if found:
            read(replay.rest())
            yield pa.RecordBatch.from_pylist([found | {"repaired_sha256": digest.hexdigest()}], schema)

    return with_plans(rows, plans).mapInArrow(apply, shape)
